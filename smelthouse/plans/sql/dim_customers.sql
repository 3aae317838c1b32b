-- uses: integrated_customers
SELECT
    row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, gender, bdate NULLS FIRST) AS customer_key,
    cst_id AS customer_id,
    cst_key AS customer_number,
    cst_firstname AS first_name,
    cst_lastname AS last_name,
    cntry AS country,
    cst_marital_status AS marital_status,
    gender,
    bdate AS birthdate,
    cst_create_date AS create_date
FROM integrated_customers
