-- Staging after the files of business days up to 2024-03-31 only.
SELECT * FROM {{stage_increments through=DATE '2024-03-31'}}
