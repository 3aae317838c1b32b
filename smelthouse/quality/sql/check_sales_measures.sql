SELECT sls_sales, sls_quantity, sls_price, count(*) AS n_rows
FROM crm_sales_details
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price) IS NOT TRUE
GROUP BY ALL
ORDER BY ALL NULLS FIRST
