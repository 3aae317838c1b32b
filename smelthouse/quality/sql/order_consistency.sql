-- uses: silver_sales
SELECT
    upper(rtrim(sls_ord_num, ' ')) AS order_number,
    count(*) AS n_lines,
    count(DISTINCT sls_cust_id) AS n_customers,
    count(DISTINCT sls_order_dt) AS n_order_dates,
    count(sls_prd_key) - count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS extra_lines
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY order_number
HAVING n_customers > 1 OR n_order_dates > 1 OR extra_lines > 0
