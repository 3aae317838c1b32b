-- uses: fact_sales
WITH sources AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS bronze_lines,
        coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
        count(*) AS silver_lines,
        coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM repaired_sales
    GROUP BY ALL
),
facts AS (
    SELECT
        date_trunc('month', order_date)::DATE AS fact_month,
        count(*) AS gold_lines,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        count(*) - count(product_key) AS without_product,
        count(*) - count(customer_key) AS without_customer
    FROM fact_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_month)
FROM sources
JOIN facts ON order_month IS NOT DISTINCT FROM fact_month
