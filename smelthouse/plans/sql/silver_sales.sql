-- uses: repaired_sales
SELECT
    * EXCLUDE (order_date, shipping_date, due_date, amount, price) REPLACE (
        order_date AS sls_order_dt,
        shipping_date AS sls_ship_dt,
        due_date AS sls_due_dt,
        amount AS sls_sales,
        price AS sls_price
    ),
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM repaired_sales
