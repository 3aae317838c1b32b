-- uses: wide_sales
WITH monthly AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        coalesce(upper(rtrim(category, ' ')), 'N/A') AS label,
        coalesce(product_key, 0) AS product,
        coalesce(sum(quantity), 0) AS units,
        coalesce(sum(sales_amount), 0) AS amount
    FROM wide_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
earlier(order_month, label, product, prior_units, prior_amount) AS (
    SELECT (order_month + INTERVAL 1 YEAR)::DATE, label, product, units, amount FROM monthly
),
changes AS (
    SELECT
        *,
        coalesce(amount, 0) - coalesce(prior_amount, 0) AS change,
        (units - prior_units) * prior_amount // nullif(prior_units, 0) AS volume,
        CASE
            WHEN product = 0 THEN 'other'
            WHEN prior_amount IS NULL THEN 'new'
            WHEN amount IS NULL THEN 'lost'
            WHEN units > 0 AND prior_units > 0 THEN 'steady'
            ELSE 'other'
        END AS kind
    FROM monthly FULL JOIN earlier USING (order_month, label, product)
)
SELECT
    order_month,
    label AS category,
    coalesce(sum(amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(prior_amount), 0)::BIGINT AS prior_year_sales,
    sum(if(kind = 'steady', volume, 0))::BIGINT AS volume_effect,
    sum(if(kind = 'steady', change - volume, 0))::BIGINT AS price_effect,
    sum(if(kind = 'new', change, 0))::BIGINT AS new_products,
    sum(if(kind = 'lost', change, 0))::BIGINT AS lost_products,
    sum(if(kind = 'other', change, 0))::BIGINT AS unexplained
FROM changes
WHERE order_month IN (SELECT order_month FROM monthly INTERSECT SELECT order_month FROM earlier)
GROUP BY ALL
