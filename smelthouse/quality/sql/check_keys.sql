SELECT table_name, min(spelling) AS key_value, count(spelling) AS duplicate, count(*) AS n_rows
FROM (
    SELECT 'crm_cust_info', cst_id::TEXT FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::TEXT FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', cid FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', id FROM erp_px_cat_g1v2
) AS all_keys(table_name, spelling)
GROUP BY table_name, upper(rtrim(spelling, ' '))
HAVING duplicate <> 1
