-- uses: silver_sales
SELECT *, if(sls_price > median_price, 'high', 'low') AS direction
FROM (
    SELECT
        sls_ord_num, sls_prd_key, sls_price,
        quantile_disc(sls_price, 0.5) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS median_price
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_price > 0
)
WHERE sls_price >= 10::BIGINT * median_price OR 10::BIGINT * sls_price <= median_price
