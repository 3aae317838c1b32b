-- uses: lines_per_file
SELECT * FROM lines_per_file
