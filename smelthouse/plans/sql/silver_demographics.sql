-- uses: decoded_demographics
SELECT
    customer_number AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    gender AS gen,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM decoded_demographics
