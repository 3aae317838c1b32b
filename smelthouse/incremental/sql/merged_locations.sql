-- uses: silver_locations bronze_locations
WITH delivered AS (
    WITH erp_loc_a101 AS (FROM bronze_locations)
    SELECT * FROM (${silver_locations}) WHERE cid IS NOT NULL
)
FROM silver_locations AS old
ANTI JOIN delivered AS new ON upper(rtrim(new.cid, ' ')) = upper(rtrim(old.cid, ' '))
UNION ALL
FROM delivered
