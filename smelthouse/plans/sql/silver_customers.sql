-- uses: tidy_customer_records
SELECT * EXCLUDE (place), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM tidy_customer_records
WHERE place = 1
