-- uses: silver_categories bronze_categories
WITH delivered AS (
    WITH erp_px_cat_g1v2 AS (FROM bronze_categories)
    SELECT * FROM (${silver_categories}) WHERE id IS NOT NULL
)
FROM silver_categories AS old
ANTI JOIN delivered AS new ON upper(rtrim(new.id, ' ')) = upper(rtrim(old.id, ' '))
UNION ALL
FROM delivered
