-- uses: silver_products
WITH listed AS (SELECT upper(rtrim(id, ' ')) AS category_id, count(*) AS n FROM erp_px_cat_g1v2 GROUP BY ALL),
used AS (
    SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS n, count(prd_end_dt) AS ended
    FROM silver_products
    GROUP BY ALL
)
SELECT
    category_id,
    coalesce(listed.n, 0) AS n_listed,
    coalesce(used.n, 0) AS n_versions,
    coalesce(used.n - ended, 0) AS n_current,
    CASE
        WHEN n_listed = 0 THEN 'unlisted'
        WHEN n_listed > 1 THEN 'repeated'
        WHEN n_versions = 0 THEN 'unused'
        ELSE 'ok'
    END AS status
FROM listed
FULL JOIN used USING (category_id)
WHERE category_id IS NOT NULL
