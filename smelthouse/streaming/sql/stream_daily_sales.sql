-- uses: silver_sales
SELECT
    sls_order_dt AS order_date,
    count(*) AS n_lines,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales
GROUP BY ALL
