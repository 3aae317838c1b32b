-- uses: wide_sales
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY sales_amount DESC, product_key))::INT AS sales_rank,
    * EXCLUDE (country)
FROM (
    SELECT
        coalesce(upper(country), 'N/A') AS country, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM wide_sales
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
