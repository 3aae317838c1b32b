-- uses: silver_customers silver_products silver_sales silver_demographics
SELECT *, n_violations = 0 AS passed
FROM (
    SELECT 'customer_id', count(*), count(*) FILTER (cst_id IS NULL OR copies > 1)
    FROM (SELECT cst_id, count(*) OVER (PARTITION BY cst_id) AS copies FROM silver_customers)
    UNION ALL
    SELECT 'customer_names', count(*),
        count(*) FILTER (' ' IN (cst_firstname[1], cst_firstname[-1], cst_lastname[1], cst_lastname[-1]))
    FROM silver_customers
    UNION ALL
    SELECT 'product_cost', count(*), count(*) FILTER ((prd_cost >= 0) IS NOT TRUE) FROM silver_products
    UNION ALL
    SELECT 'product_dates', count(*), count(*) FILTER (prd_start_dt > prd_end_dt) FROM silver_products
    UNION ALL
    SELECT 'order_date', count(*), count(*) FILTER (sls_order_dt NOT BETWEEN '2000-01-01' AND '2050-01-01')
    FROM silver_sales
    UNION ALL
    SELECT 'date_order', count(*), count(*) FILTER (sls_order_dt > least(sls_ship_dt, sls_due_dt))
    FROM silver_sales
    UNION ALL
    SELECT 'sales_measures', count(*), count(*) - count(*) FILTER (
        least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price
    )
    FROM silver_sales
    UNION ALL
    SELECT 'birthdate', count(*), count(*) FILTER (bdate NOT BETWEEN '1925-01-01' AND '2025-01-01')
    FROM silver_demographics
) AS counts(check_name, n_rows, n_violations)
