-- uses: fact_sales
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(DISTINCT upper(rtrim(order_number, ' '))) AS n_orders,
        count(DISTINCT customer_key) AS n_customers,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(sales_amount)::BIGINT FROM months WHERE order_month <= this.order_month) AS running_sales,
    (SELECT sales_amount FROM months WHERE order_month + INTERVAL 1 YEAR = this.order_month) AS prior_year_sales
FROM months AS this
