-- uses: silver_sales delivered_silver_sales
SELECT
    dwh_create_date,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) AS n_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM (FROM silver_sales UNION ALL SELECT *, TIMESTAMP '2025-01-02' FROM delivered_silver_sales)
GROUP BY ALL
