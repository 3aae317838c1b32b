SELECT * EXCLUDE (prd_cost, prd_line), prd_cost
FROM crm_prd_info
WHERE prd_start_dt > prd_end_dt
