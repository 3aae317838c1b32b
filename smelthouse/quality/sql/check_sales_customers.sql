-- uses: silver_customers
SELECT sls_ord_num, sls_cust_id
FROM crm_sales_details
ANTI JOIN silver_customers ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
