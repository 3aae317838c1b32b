SELECT *, count(*) AS n_rows
FROM (
    SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
) AS codes(column_name, raw_value)
GROUP BY ALL
