-- uses: fact_sales
SELECT
    customer_key,
    customer_id,
    date_sub('year', birthdate, DATE '2025-01-01')::INT AS age,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS n_orders,
    count(DISTINCT product_key) AS n_products,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    min(order_date) FILTER (order_date BETWEEN '2000-01-01' AND '2025-01-01') AS first_order,
    max(order_date) FILTER (order_date BETWEEN '2000-01-01' AND '2025-01-01') AS last_order,
    (DATE '2025-01-01' - last_order)::INT AS recency_days
FROM dim_customers
LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, birthdate
