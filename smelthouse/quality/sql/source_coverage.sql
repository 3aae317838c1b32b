-- uses: silver_customers silver_demographics silver_locations
WITH crm AS (SELECT upper(rtrim(cst_key, ' ')) AS number, count(*) AS n FROM silver_customers GROUP BY ALL),
demographics AS (SELECT upper(rtrim(cid, ' ')) AS number, count(*) AS n FROM silver_demographics GROUP BY ALL),
locations AS (SELECT upper(rtrim(cid, ' ')) AS number, count(*) AS n FROM silver_locations GROUP BY ALL)
SELECT
    crm.n IS NOT NULL AS in_crm,
    demographics.n IS NOT NULL AS in_demographics,
    locations.n IS NOT NULL AS in_locations,
    count(*) AS n_numbers,
    count(*) FILTER (greatest(crm.n, demographics.n, locations.n) > 1) AS n_repeated
FROM crm
FULL JOIN demographics USING (number)
FULL JOIN locations USING (number)
WHERE number IS NOT NULL
GROUP BY ALL
