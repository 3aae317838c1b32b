WITH items AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM items)
SELECT *, n_both * (SELECT count(DISTINCT basket) FROM items) / (n_a * n_b) AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted AS a
    JOIN counted AS b ON a.basket = b.basket AND a.product < b.product
    GROUP BY ALL
)
WHERE n_both >= 3
