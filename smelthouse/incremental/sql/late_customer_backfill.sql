-- uses: keyed_sales stable_customer_keys
SELECT order_number, product_key, sls_cust_id AS customer_id, known.customer_key, order_date, sales_amount
FROM keyed_sales
LEFT JOIN stable_customer_keys AS known ON known.customer_id = sls_cust_id
WHERE keyed_sales.customer_key IS NULL
