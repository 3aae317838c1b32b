-- uses: dim_customers bronze_customers
SELECT customer_id, min(customer_key) AS customer_key, false AS is_new
FROM dim_customers
GROUP BY customer_id
UNION ALL
SELECT cst_id, (SELECT count(*) FROM dim_customers) + row_number() OVER (ORDER BY cst_id), true
FROM (SELECT cst_id FROM bronze_customers WHERE cst_id IS NOT NULL EXCEPT SELECT customer_id FROM dim_customers)
