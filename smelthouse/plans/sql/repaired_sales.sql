-- Raw order lines beside what cleaning makes of their dates and measures.
SELECT
    *,
    if(sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS order_date,
    if(sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS shipping_date,
    if(sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS due_date,
    coalesce(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL))::INT AS amount,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0))::INT AS price
FROM crm_sales_details
