-- Raw locations beside their cleaned id and country.
SELECT
    *,
    translate(cid, '-', '') AS customer_number,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS country
FROM erp_loc_a101
