-- uses: closed_product_versions
SELECT
    prd_id,
    prd_key,
    prd_start_dt::DATE AS start_date,
    prd_end_dt::DATE AS source_end,
    derived_end,
    CASE
        WHEN source_end < start_date THEN 'ends_before_start'
        WHEN source_end IS NULL THEN 'left_open'
        WHEN derived_end IS NULL THEN 'reopened'
        WHEN source_end < derived_end THEN 'gap'
        ELSE 'overlap'
    END AS finding
FROM closed_product_versions
WHERE source_end IS DISTINCT FROM derived_end
