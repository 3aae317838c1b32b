-- The fact's rows, each still with the customer id that its line gave.
-- uses: silver_sales dim_customers dim_products
SELECT
    sls_ord_num AS order_number,
    product_key,
    customer_key,
    sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date,
    sls_sales AS sales_amount,
    sls_quantity AS quantity,
    sls_price AS price,
    sls_cust_id
FROM silver_sales
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN dim_customers ON customer_id = sls_cust_id
