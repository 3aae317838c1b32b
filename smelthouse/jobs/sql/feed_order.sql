SELECT *
FROM (
    VALUES ('crm_cust_info', 1), ('crm_prd_info', 2), ('crm_sales_details', 3),
        ('erp_cust_az12', 4), ('erp_loc_a101', 5), ('erp_px_cat_g1v2', 6)
) AS feeds(table_name, load_order)
