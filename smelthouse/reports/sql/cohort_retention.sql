-- uses: silver_sales silver_customers
WITH cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
        count(DISTINCT cst_id) AS n_active
    FROM (
        SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY cst_id))::DATE AS cohort_month
        FROM silver_sales
        JOIN silver_customers ON cst_id = sls_cust_id
        WHERE sls_order_dt BETWEEN '2000-01-01' AND '2025-01-01'
    )
    GROUP BY ALL
)
SELECT *, n_active / cohort_size AS retention
FROM cells
JOIN (SELECT cohort_month, n_active AS cohort_size FROM cells WHERE months_since = 0) USING (cohort_month)
