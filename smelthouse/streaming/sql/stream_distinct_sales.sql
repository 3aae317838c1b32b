-- uses: distinct_raw_sales
WITH crm_sales_details AS (FROM distinct_raw_sales)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_sales})
