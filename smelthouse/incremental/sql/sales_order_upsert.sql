-- uses: silver_sales delivered_silver_sales
SELECT * EXCLUDE (dwh_create_date)
FROM silver_sales AS old
ANTI JOIN delivered_silver_sales AS new ON upper(rtrim(new.sls_ord_num, ' ')) = upper(rtrim(old.sls_ord_num, ' '))
UNION ALL
FROM delivered_silver_sales WHERE sls_ord_num IS NOT NULL
