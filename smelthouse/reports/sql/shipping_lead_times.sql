-- uses: wide_sales
SELECT
    country,
    year(order_date)::INT AS order_year,
    count(*) AS n_lines,
    avg(lead_days) AS mean_days,
    list(lead_days ORDER BY lead_days)[(count(*) + 1) // 2] AS median_days,
    list(lead_days ORDER BY lead_days)[(95 * count(*) + 99) // 100] AS p95_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (
    SELECT * REPLACE (coalesce(upper(country), 'N/A') AS country), (shipping_date - order_date)::INT AS lead_days
    FROM wide_sales
    WHERE order_date >= '2000-01-01' AND shipping_date BETWEEN order_date AND '2050-01-01'
)
GROUP BY ALL
