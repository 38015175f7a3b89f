-- After loading every day, the stored report equals the report over final staging.
SELECT * FROM {{customer_retention}}
