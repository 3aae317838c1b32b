-- uses: load_silver
WITH layouts(load_order, bronze, added_in_silver) AS (
    SELECT 1, (SELECT list(column_name) FROM (DESCRIBE FROM crm_cust_info)), NULL
    UNION ALL SELECT 2, (SELECT list(column_name) FROM (DESCRIBE FROM crm_prd_info)), ['cat_id']
    UNION ALL SELECT 3, (SELECT list(column_name) FROM (DESCRIBE FROM crm_sales_details)), NULL
    UNION ALL SELECT 4, (SELECT list(column_name) FROM (DESCRIBE FROM erp_cust_az12)), NULL
    UNION ALL SELECT 5, (SELECT list(column_name) FROM (DESCRIBE FROM erp_loc_a101)), NULL
    UNION ALL SELECT 6, (SELECT list(column_name) FROM (DESCRIBE FROM erp_px_cat_g1v2)), NULL
)
SELECT
    unnest(['bronze', 'silver']) AS layer,
    table_name,
    unnest([
        array_to_string(bronze, ','),
        array_to_string(list_concat(bronze[:1], added_in_silver, bronze[2:], ['dwh_create_date']), ',')
    ]) AS column_names,
    unnest([rows_read, rows_written]) AS rows_filled,
    0::BIGINT AS rows_after_reset
FROM load_silver
JOIN layouts USING (load_order)
