-- uses: fact_sales
WITH keys(table_name, key) AS (
    SELECT 'dim_customers', customer_key FROM dim_customers
    UNION ALL SELECT 'dim_products', product_key FROM dim_products
),
facts(table_name, key) AS (
    SELECT 'dim_customers', customer_key FROM fact_sales
    UNION ALL SELECT 'dim_products', product_key FROM fact_sales
)
SELECT
    dimension AS table_name, n_rows, bad_keys, skipped_keys, dangling_facts, unkeyed_facts, unused_rows,
    bad_keys + skipped_keys + dangling_facts = 0 AS passed
FROM
    (VALUES ('dim_customers'), ('dim_products')) AS dimensions(dimension),
    LATERAL (
        SELECT
            count(*) AS n_rows,
            count(*) - count(DISTINCT key) FILTER (key > 0) AS bad_keys,
            greatest(max(key), 0) - count(DISTINCT key) FILTER (key > 0) AS skipped_keys
        FROM keys
        WHERE table_name = dimension
    ),
    LATERAL (
        SELECT count(key) AS dangling_facts, count(*) - count(key) AS unkeyed_facts
        FROM facts ANTI JOIN keys USING (table_name, key)
        WHERE table_name = dimension
    ),
    LATERAL (
        SELECT count(*) AS unused_rows FROM keys ANTI JOIN facts USING (table_name, key) WHERE table_name = dimension
    )
