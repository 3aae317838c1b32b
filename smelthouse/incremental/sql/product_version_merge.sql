-- uses: merged_product_versions
WITH crm_prd_info AS (FROM merged_product_versions)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_products})
