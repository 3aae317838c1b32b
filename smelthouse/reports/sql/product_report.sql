-- uses: fact_sales
SELECT
    * EXCLUDE (product_cost),
    sales_amount / nullif(quantity, 0) AS average_price,
    sales_amount - quantity * product_cost AS margin
FROM (
    SELECT
        product_key, product_number, product_cost,
        count(DISTINCT upper(rtrim(order_number, ' '))) AS n_orders,
        count(DISTINCT customer_key) AS n_customers,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM dim_products
    LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL
)
