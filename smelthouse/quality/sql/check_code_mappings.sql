-- uses: decoded_demographics decoded_locations
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'gen', gen, gender FROM decoded_demographics
    UNION ALL SELECT 'cntry', cntry, country FROM decoded_locations
) AS codes(column_name, raw_value, mapped_value)
GROUP BY ALL
