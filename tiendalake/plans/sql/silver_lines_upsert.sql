-- landing: a=2025-04-30, b=2025-06-16
-- uses: silver_lines_latest@a, silver_lines_latest@b
SELECT * FROM silver_lines_latest@b
UNION ALL
SELECT * FROM silver_lines_latest@a s
WHERE NOT EXISTS (SELECT 1 FROM silver_lines_latest@b b WHERE b.detalle_id = s.detalle_id)
