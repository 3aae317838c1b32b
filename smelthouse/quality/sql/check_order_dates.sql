-- uses: repaired_sales
SELECT
    sls_ord_num,
    nullif(line.sls_order_dt, 0) AS sls_order_dt,
    sls_ship_dt,
    sls_due_dt,
    CASE
        WHEN line.sls_order_dt <= 0 THEN 'not_positive'
        WHEN length(line.sls_order_dt::TEXT) <> 8 THEN 'wrong_length'
        WHEN line.sls_order_dt NOT BETWEEN 20000101 AND 20500101 THEN 'out_of_range'
        ELSE 'not_a_date'
    END AS reason
FROM repaired_sales AS line
WHERE line.sls_order_dt IS NOT NULL AND (order_date BETWEEN '2000-01-01' AND '2050-01-01') IS NOT TRUE
