-- uses: judged_lines
SELECT feed, file_no, line_text, reason
FROM judged_lines
WHERE reason IS NOT NULL
