-- uses: integrated_customers
SELECT
    cst_id,
    (SELECT count(*) FROM silver_demographics WHERE upper(rtrim(cid, ' ')) = number) AS n_demographics,
    (SELECT count(*) FROM silver_locations WHERE upper(rtrim(cid, ' ')) = number) AS n_locations,
    n_rows
FROM (SELECT cst_id, upper(rtrim(cst_key, ' ')) AS number, count(*) AS n_rows FROM integrated_customers GROUP BY ALL)
WHERE n_rows > 1
