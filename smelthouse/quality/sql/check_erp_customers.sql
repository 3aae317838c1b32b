-- uses: silver_customers decoded_demographics decoded_locations
SELECT *
FROM (
    SELECT 'erp_cust_az12', cid, customer_number FROM decoded_demographics
    UNION ALL SELECT 'erp_loc_a101', cid, customer_number FROM decoded_locations
) AS erp_rows(table_name, raw_cid, cid)
ANTI JOIN silver_customers ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
WHERE cid IS NOT NULL
