-- uses: silver_customers bronze_customers
WITH delivered AS (
    WITH crm_cust_info AS (FROM bronze_customers)
    SELECT * FROM (${silver_customers})
),
changes AS (
    SELECT new.*, if(old.cst_id IS NULL, 'inserted', 'updated') AS outcome
    FROM (FROM delivered EXCEPT FROM silver_customers) AS new
    LEFT JOIN silver_customers AS old ON old.cst_id = new.cst_id
    WHERE coalesce(new.cst_create_date, DATE '-infinity') >= coalesce(old.cst_create_date, DATE '-infinity')
)
SELECT * EXCLUDE (dwh_create_date)
FROM (FROM changes UNION ALL SELECT *, 'kept' FROM silver_customers ANTI JOIN changes USING (cst_id))
