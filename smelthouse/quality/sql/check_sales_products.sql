-- uses: silver_products
SELECT sls_ord_num, sls_prd_key
FROM crm_sales_details
ANTI JOIN silver_products ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
WHERE sls_prd_key IS NOT NULL
