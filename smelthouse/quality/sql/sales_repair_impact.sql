-- uses: repaired_sales
SELECT
    coalesce(['negative', 'zero', 'positive'][sign(sls_sales) + 2], 'missing') AS sales_state,
    coalesce(['negative', 'zero', 'positive'][sign(sls_quantity) + 2], 'missing') AS quantity_state,
    coalesce(['negative', 'zero', 'positive'][sign(sls_price) + 2], 'missing') AS price_state,
    count(*) AS n_lines,
    count(*) FILTER (amount IS DISTINCT FROM sls_sales) AS sales_changed,
    count(*) FILTER (price IS DISTINCT FROM sls_price) AS price_changed,
    count(*) - count(*) FILTER (least(amount, sls_quantity, price) > 0 AND amount = sls_quantity::BIGINT * price)
        AS still_invalid,
    coalesce(sum(sls_sales), 0)::BIGINT AS amount_before,
    coalesce(sum(amount), 0)::BIGINT AS amount_after
FROM repaired_sales
GROUP BY ALL
