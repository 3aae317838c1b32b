-- uses: judged_lines
SELECT
    fields[1] AS cid,
    fields[2] AS cntry
FROM judged_lines
WHERE feed = 'erp_loc_a101' AND reason IS NULL
