-- uses: wide_sales
SELECT
    country, gender, marital_status,
    count(*) AS n_lines,
    count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (
    SELECT * REPLACE (
        coalesce(upper(country), 'N/A') AS country,
        coalesce(upper(gender), 'N/A') AS gender,
        coalesce(upper(marital_status), 'N/A') AS marital_status
    )
    FROM wide_sales
)
GROUP BY CUBE (country, gender, marital_status)
HAVING n_lines > 0
