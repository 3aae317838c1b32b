-- Raw customer records with their place among those of the same id; place 1 counts.
SELECT *, row_number() OVER newest_first AS place
FROM crm_cust_info
WINDOW newest_first AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
        cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
)
