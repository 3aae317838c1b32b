-- uses: decoded_locations
SELECT customer_number AS cid, country AS cntry, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM decoded_locations
