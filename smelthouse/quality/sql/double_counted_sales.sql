-- uses: silver_sales dim_customers dim_products
WITH customers AS (SELECT customer_id, count(*) AS c FROM dim_customers GROUP BY ALL),
products AS (SELECT upper(rtrim(product_number, ' ')) AS number, count(*) AS p FROM dim_products GROUP BY ALL),
lines AS (
    FROM silver_sales
    LEFT JOIN customers ON customer_id = sls_cust_id
    LEFT JOIN products ON number = upper(rtrim(sls_prd_key, ' '))
),
shares(table_name, key_value, n_rows, extra, amount) AS (
    SELECT 'dim_products', number, p, p - 1, sls_sales FROM lines WHERE p > 1
    UNION ALL SELECT 'dim_customers', customer_id::TEXT, c, (c - 1) * coalesce(p, 1), sls_sales FROM lines WHERE c > 1
)
SELECT
    table_name, key_value, n_rows,
    sum(extra)::BIGINT AS extra_lines,
    coalesce(sum(extra * amount), 0)::BIGINT AS extra_amount
FROM shares
GROUP BY ALL
