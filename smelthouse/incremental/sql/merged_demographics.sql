-- uses: silver_demographics bronze_demographics
WITH delivered AS (
    WITH erp_cust_az12 AS (FROM bronze_demographics)
    SELECT * FROM (${silver_demographics}) WHERE cid IS NOT NULL
)
FROM silver_demographics AS old
ANTI JOIN delivered AS new ON upper(rtrim(new.cid, ' ')) = upper(rtrim(old.cid, ' '))
UNION ALL
FROM delivered
