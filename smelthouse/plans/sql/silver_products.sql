-- uses: closed_product_versions
SELECT
    v.prd_id,
    translate(v.prd_key[:5], '-', '_') AS cat_id,
    v.prd_key[7:] AS prd_key,
    v.prd_nm,
    coalesce(v.prd_cost, 0) AS prd_cost,
    coalesce(known.label, 'n/a') AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    v.derived_end AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM closed_product_versions AS v
LEFT JOIN (VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring')) AS known(code, label)
    ON known.code = upper(trim(v.prd_line, ' '))
