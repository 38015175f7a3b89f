-- Re-delivering an old day's files changes nothing: staging as after all files.
SELECT * FROM {{stage_increments}}
