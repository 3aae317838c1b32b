-- uses: merged_demographics merged_locations merged_categories
SELECT 'erp_cust_az12' AS table_name, cid AS id, bdate, gen FROM merged_demographics
UNION ALL BY NAME SELECT 'erp_loc_a101' AS table_name, cid AS id, cntry FROM merged_locations
UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS table_name, id, cat, subcat, maintenance FROM merged_categories
