-- Every archived data line with its fields and, if it is rejected, the reason.
WITH layouts(feed, kinds) AS (
    VALUES
        ('crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
        ('crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
        ('crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_cust_az12', ['text', 'date', 'text']),
        ('erp_loc_a101', ['text', 'text']),
        ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
),
lines AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields
    FROM extract_lines
    JOIN layouts USING (feed)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY feed, file_no) AND line_text <> ''
),
cells AS (
    SELECT feed, file_no, line_no, unnest(fields) AS field, unnest(kinds) AS kind FROM lines
),
faults AS (
    SELECT
        feed, file_no, line_no,
        bool_or(field IS NOT NULL AND NOT CASE kind
            WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
                AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
            WHEN 'timestamp' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                AND field >= '0001' AND try_cast(field AS TIMESTAMP) IS NOT NULL
            ELSE true
        END) AS bad_value,
        bool_or(kind = 'text' AND length(field) > 50) AS too_long
    FROM cells
    GROUP BY ALL
)
SELECT
    feed, file_no, line_text, fields,
    CASE
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN bad_value THEN 'bad_value'
        WHEN too_long THEN 'too_long'
    END AS reason
FROM lines
JOIN faults USING (feed, file_no, line_no)
