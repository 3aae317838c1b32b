-- uses: silver_sales silver_customers silver_products
SELECT *
FROM (
    SELECT
        * EXCLUDE (dwh_create_date),
        concat_ws(
            ',',
            if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'customer'),
            if(
                upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products),
                NULL, 'product'
            ),
            if(sls_order_dt BETWEEN '2000-01-01' AND '2050-01-01', NULL, 'order_date'),
            if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
            if(
                least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price,
                NULL, 'measures'
            )
        ) AS faults
    FROM silver_sales
)
WHERE faults <> ''
