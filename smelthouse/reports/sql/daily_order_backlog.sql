-- uses: silver_sales
WITH spans AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS n, sum(sls_sales) AS amount
    FROM silver_sales
    WHERE sls_order_dt >= '2000-01-01' AND sls_ship_dt BETWEEN sls_order_dt AND '2050-01-01'
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(ordered), max(shipped), INTERVAL 1 DAY))::DATE AS calendar_date FROM spans
)
SELECT
    calendar_date,
    coalesce(sum(n) FILTER (ordered = calendar_date), 0)::BIGINT AS ordered_lines,
    coalesce(sum(n) FILTER (shipped = calendar_date), 0)::BIGINT AS shipped_lines,
    coalesce(sum(n) FILTER (shipped > calendar_date), 0)::BIGINT AS open_lines,
    coalesce(sum(amount) FILTER (shipped > calendar_date), 0)::BIGINT AS open_amount
FROM calendar
LEFT JOIN spans ON calendar_date BETWEEN ordered AND shipped
GROUP BY ALL
