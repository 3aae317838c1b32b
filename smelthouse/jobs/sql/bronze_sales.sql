-- uses: judged_lines
SELECT
    fields[1] AS sls_ord_num,
    fields[2] AS sls_prd_key,
    try_cast(fields[3] AS BIGINT) AS sls_cust_id,
    try_cast(fields[4] AS INT) AS sls_order_dt,
    try_cast(fields[5] AS INT) AS sls_ship_dt,
    try_cast(fields[6] AS INT) AS sls_due_dt,
    try_cast(fields[7] AS INT) AS sls_sales,
    try_cast(fields[8] AS INT) AS sls_quantity,
    try_cast(fields[9] AS INT) AS sls_price
FROM judged_lines
WHERE feed = 'crm_sales_details' AND reason IS NULL
