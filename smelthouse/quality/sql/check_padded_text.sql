WITH cells(table_name, column_name, raw_value) AS (
    SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
)
SELECT *, if(raw_value[1] <> ' ', 'trailing', if(raw_value[-1] <> ' ', 'leading', 'both')) AS side
FROM cells
WHERE ' ' IN (raw_value[1], raw_value[-1])
