-- uses: silver_customers silver_demographics silver_locations
SELECT c.*, d.bdate, d.gen, l.cntry, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender
FROM silver_customers AS c
LEFT JOIN silver_demographics AS d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
LEFT JOIN silver_locations AS l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
