-- uses: silver_customers silver_products silver_demographics silver_locations
WITH children(check_name, child) AS (
    SELECT 'sales_customers', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'sales_products', upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
    UNION ALL SELECT 'demographics', upper(rtrim(cid, ' ')) FROM silver_demographics
    UNION ALL SELECT 'locations', upper(rtrim(cid, ' ')) FROM silver_locations
),
parents(checked_by, parent) AS (
    SELECT 'sales_customers', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'sales_products', upper(rtrim(prd_key, ' ')) FROM silver_products
    UNION ALL SELECT unnest(['demographics', 'locations']), upper(rtrim(cst_key, ' ')) FROM silver_customers
),
judged AS (
    SELECT
        *,
        NOT EXISTS (FROM parents WHERE checked_by = check_name AND parent = child) AS unmatched,
        child NOT IN (SELECT parent FROM parents WHERE checked_by = check_name) AS certain
    FROM children
)
SELECT
    check_name,
    count(child) FILTER (unmatched) AS n_orphans,
    count(unmatched) FILTER (child IS NULL) AS null_children,
    (SELECT count(*) FROM parents WHERE checked_by = check_name AND parent IS NULL) AS null_parents,
    count(*) FILTER (certain) AS n_certain
FROM (SELECT unnest(['sales_customers', 'sales_products', 'demographics', 'locations']) AS check_name)
LEFT JOIN judged USING (check_name)
GROUP BY check_name
