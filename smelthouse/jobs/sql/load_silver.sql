-- uses: feed_order silver_customers silver_products silver_sales
-- uses: silver_demographics silver_locations silver_categories
WITH counts(load_order, rows_read, rows_written, filled) AS (
    SELECT 1, (SELECT count(*) FROM crm_cust_info), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_customers)
    UNION ALL
    SELECT 2, (SELECT count(*) FROM crm_prd_info), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_products)
    UNION ALL
    SELECT 3, (SELECT count(*) FROM crm_sales_details), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_sales)
    UNION ALL
    SELECT 4, (SELECT count(*) FROM erp_cust_az12), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_demographics)
    UNION ALL
    SELECT 5, (SELECT count(*) FROM erp_loc_a101), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_locations)
    UNION ALL
    SELECT 6, (SELECT count(*) FROM erp_px_cat_g1v2), dwh_create_date, [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM silver_categories)
)
SELECT
    table_name, load_order, rows_read, rows_written,
    (rows_written * len(filled) - list_sum(filled))::BIGINT AS null_cells,
    TIMESTAMP '2025-01-01' AS load_time
FROM feed_order
JOIN counts USING (load_order)
