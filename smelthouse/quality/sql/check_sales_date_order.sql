-- uses: repaired_sales
SELECT sls_ord_num, order_date AS sls_order_dt, shipping_date AS sls_ship_dt, due_date AS sls_due_dt
FROM repaired_sales AS line
WHERE line.sls_order_dt > least(line.sls_ship_dt, line.sls_due_dt)
