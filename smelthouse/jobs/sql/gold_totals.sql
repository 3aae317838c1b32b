-- uses: fact_sales
SELECT 'dim_customers' AS table_name, count(*) AS n_rows, NULL::BIGINT AS sales_amount FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), NULL FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales
