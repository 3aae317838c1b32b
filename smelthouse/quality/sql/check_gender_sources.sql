-- uses: integrated_customers
SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender, count(*) AS n_rows
FROM integrated_customers
GROUP BY ALL
ORDER BY ALL NULLS FIRST
