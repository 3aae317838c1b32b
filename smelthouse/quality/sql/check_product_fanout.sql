-- uses: dim_products
SELECT min(product_number) AS prd_key, count(*) AS n_rows
FROM dim_products
GROUP BY upper(rtrim(product_number, ' '))
HAVING n_rows > 1
