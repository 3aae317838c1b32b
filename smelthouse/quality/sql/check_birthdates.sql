SELECT bdate, if(bdate < '1925-01-01', 'too_old', 'future') AS reason, count(*) AS n_rows
FROM erp_cust_az12
WHERE bdate NOT BETWEEN '1925-01-01' AND '2025-01-01'
GROUP BY ALL
