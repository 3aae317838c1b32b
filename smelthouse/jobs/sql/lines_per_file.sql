-- uses: judged_lines
SELECT feed, file_no, count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM judged_lines
GROUP BY ALL
