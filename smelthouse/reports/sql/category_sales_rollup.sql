-- uses: wide_sales
SELECT
    (2 - grouping(category) - grouping(subcategory))::INT AS depth,
    category,
    subcategory,
    count(*) AS n_lines,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(quantity::BIGINT * product_cost), 0)::BIGINT AS cost_amount
FROM (
    SELECT * REPLACE (
        coalesce(upper(rtrim(category, ' ')), 'N/A') AS category,
        coalesce(upper(rtrim(subcategory, ' ')), 'N/A') AS subcategory
    )
    FROM wide_sales
)
GROUP BY ROLLUP (category, subcategory)
