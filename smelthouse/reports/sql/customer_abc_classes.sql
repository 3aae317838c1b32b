-- uses: silver_sales silver_customers
WITH ranked AS (
    SELECT
        *,
        row_number() OVER by_revenue AS sales_rank,
        (sum(sales_amount) OVER by_revenue)::BIGINT AS running_sales
    FROM (
        SELECT sls_cust_id AS customer_id, sum(sls_sales)::BIGINT AS sales_amount
        FROM silver_sales
        JOIN silver_customers ON cst_id = sls_cust_id
        GROUP BY ALL
    )
    WHERE sales_amount > 0
    WINDOW by_revenue AS (ORDER BY sales_amount DESC, customer_id)
)
SELECT
    *,
    CASE
        WHEN 100 * (running_sales - sales_amount) < 80 * sum(sales_amount) OVER () THEN 'A'
        WHEN 100 * (running_sales - sales_amount) < 95 * sum(sales_amount) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
