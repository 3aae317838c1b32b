-- Raw demographics beside their cleaned id and gender.
SELECT
    *,
    regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS customer_number,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a'
    ) AS gender
FROM erp_cust_az12
