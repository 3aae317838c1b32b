-- uses: customer_duplicate_pairs
WITH RECURSIVE reach(cst_id, reached) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION
    SELECT cst_id, other
    FROM reach
    JOIN (SELECT unnest([id_a, id_b]) AS one, unnest([id_b, id_a]) AS other FROM customer_duplicate_pairs)
        ON one = reached
)
SELECT
    cst_id AS customer_id,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    first(cst_id) OVER (PARTITION BY cluster_id ORDER BY cst_create_date DESC NULLS LAST, cst_id) AS surviving_id
FROM silver_customers
JOIN (SELECT cst_id, min(reached) AS cluster_id FROM reach GROUP BY cst_id) USING (cst_id)
