-- uses: check_keys check_padded_text check_padded_categories check_product_costs check_product_dates
-- uses: check_order_dates check_sales_date_order check_sales_measures check_birthdates check_sales_customers
-- uses: check_sales_products check_erp_customers check_customer_fanout check_product_fanout
SELECT *, n_findings = 0 AS passed
FROM (
    SELECT 'check_keys', count(*) FROM check_keys
    UNION ALL SELECT 'check_padded_text', count(*) FROM check_padded_text
    UNION ALL SELECT 'check_padded_categories', count(*) FROM check_padded_categories
    UNION ALL SELECT 'check_product_costs', count(*) FROM check_product_costs
    UNION ALL SELECT 'check_product_dates', count(*) FROM check_product_dates
    UNION ALL SELECT 'check_order_dates', count(*) FROM check_order_dates
    UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'check_sales_measures', count(*) FROM check_sales_measures
    UNION ALL SELECT 'check_birthdates', count(*) FROM check_birthdates
    UNION ALL SELECT 'check_sales_customers', count(*) FROM check_sales_customers
    UNION ALL SELECT 'check_sales_products', count(*) FROM check_sales_products
    UNION ALL SELECT 'check_erp_customers', count(*) FROM check_erp_customers
    UNION ALL SELECT 'check_customer_fanout', count(*) FROM check_customer_fanout
    UNION ALL SELECT 'check_product_fanout', count(*) FROM check_product_fanout
) AS counts(check_name, n_findings)
