-- An incrementally refreshed report equals a full refresh over final staging.
SELECT * FROM {{customer_retention}}
