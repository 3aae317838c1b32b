-- uses: load_bronze bronze_customers bronze_products bronze_sales
-- uses: bronze_demographics bronze_locations bronze_categories
WITH crm_cust_info AS (FROM bronze_customers),
crm_prd_info AS (FROM bronze_products),
crm_sales_details AS (FROM bronze_sales),
erp_cust_az12 AS (FROM bronze_demographics),
erp_loc_a101 AS (FROM bronze_locations),
erp_px_cat_g1v2 AS (FROM bronze_categories)
SELECT * FROM (${gold_totals})
