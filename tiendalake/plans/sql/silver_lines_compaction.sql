-- uses: silver_lines
SELECT * FROM silver_lines
