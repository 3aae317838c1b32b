-- uses: tidy_customer_records
SELECT
    cst_id,
    cst_create_date AS valid_from,
    lead(cst_create_date) OVER succession - 1 AS valid_to,
    (row_number() OVER succession)::INT AS version_no,
    * EXCLUDE (cst_id, cst_create_date, place)
FROM (
    FROM tidy_customer_records
    WHERE cst_create_date IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY cst_id, cst_create_date)
)
WINDOW succession AS (PARTITION BY cst_id ORDER BY cst_create_date)
