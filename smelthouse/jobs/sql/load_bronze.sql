-- uses: feed_order lines_per_file
WITH feeds AS (
    SELECT
        table_name, load_order,
        count(file_no) AS files,
        coalesce(sum(rows_loaded), 0)::BIGINT AS accepted,
        coalesce(sum(rows_rejected), 0)::BIGINT AS rejected,
        count(file_no) = 0 OR max(rows_rejected) > 10 AS broken
    FROM feed_order
    LEFT JOIN (SELECT DISTINCT feed, file_no FROM extract_lines) ON feed = table_name
    LEFT JOIN lines_per_file USING (feed, file_no)
    GROUP BY ALL
),
outcomes AS (
    SELECT *, CASE sign(load_order - min(load_order) FILTER (broken) OVER ())
        WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status
    FROM feeds
)
SELECT
    table_name, load_order, status,
    if(status = 'loaded', files, NULL) AS n_files,
    if(status = 'loaded', accepted, NULL) AS rows_loaded,
    if(status = 'loaded', rejected, NULL) AS rows_rejected
FROM outcomes
