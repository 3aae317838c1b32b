-- uses: check_padded_text check_order_dates check_sales_date_order check_sales_measures
-- uses: check_sales_customers check_sales_products
WITH counts(check_name, n_violations) AS (
    SELECT 'check_padded_text', count(*) FROM check_padded_text WHERE column_name = 'sls_ord_num'
    UNION ALL SELECT 'check_order_dates', count(*) FROM check_order_dates
    UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'check_sales_measures', coalesce(sum(n_rows), 0)::BIGINT FROM check_sales_measures
    UNION ALL SELECT 'check_sales_customers', count(*) FROM check_sales_customers
    UNION ALL SELECT 'check_sales_products', count(*) FROM check_sales_products
)
SELECT *, n_violations / nullif(n_lines, 0) AS violation_rate
FROM (SELECT check_name, (SELECT count(*) FROM crm_sales_details) AS n_lines, n_violations FROM counts)
