-- uses: judged_lines
SELECT
    try_cast(fields[1] AS BIGINT) AS cst_id,
    fields[2] AS cst_key,
    fields[3] AS cst_firstname,
    fields[4] AS cst_lastname,
    fields[5] AS cst_marital_status,
    fields[6] AS cst_gndr,
    try_cast(fields[7] AS DATE) AS cst_create_date
FROM judged_lines
WHERE feed = 'crm_cust_info' AND reason IS NULL
