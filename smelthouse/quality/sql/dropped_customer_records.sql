-- uses: ranked_customer_records
SELECT
    dropped.* EXCLUDE (place),
    CASE
        WHEN dropped.cst_id IS NULL THEN 'null_id'
        WHEN dropped.cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'tie'
        ELSE 'older'
    END AS reason,
    kept.cst_create_date AS kept_create_date
FROM ranked_customer_records AS dropped
LEFT JOIN (FROM ranked_customer_records WHERE place = 1) AS kept ON kept.cst_id = dropped.cst_id
WHERE dropped.cst_id IS NULL OR dropped.place > 1
