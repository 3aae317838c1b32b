-- uses: keyed_sales
SELECT * EXCLUDE (sls_cust_id)
FROM keyed_sales
