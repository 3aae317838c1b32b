-- uses: dim_customers
WITH people AS (
    SELECT customer_id, birthdate, upper(first_name || ' ' || last_name) AS name
    FROM dim_customers
    WHERE birthdate >= '1925-01-01' AND first_name <> '' AND last_name <> ''
),
links(one, other, by_number) AS (
    SELECT a.customer_id, b.customer_id, true
    FROM dim_customers AS a
    JOIN dim_customers AS b ON upper(rtrim(a.customer_number, ' ')) = upper(rtrim(b.customer_number, ' '))
    UNION ALL
    SELECT a.customer_id, b.customer_id, false
    FROM people AS a
    JOIN people AS b USING (birthdate)
    WHERE list_bool_or([
        a.name[:i] = b.name[:i] AND a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
        FOR i IN range(length(a.name))
    ])
)
SELECT
    least(one, other) AS id_a,
    greatest(one, other) AS id_b,
    bool_or(by_number) AS same_number,
    bool_or(NOT by_number) AS same_person
FROM links
WHERE one <> other
GROUP BY ALL
