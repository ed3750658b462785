-- uses: gate_verdicts
WITH days AS (
  SELECT CAST(fecha_validacion AS DATE) AS dia,
         CAST(count(*) FILTER (WHERE layer = 'bronze') AS INTEGER) AS bronze_runs,
         CAST(count(*) FILTER (WHERE layer = 'silver') AS INTEGER) AS silver_runs,
         count(*) FILTER (WHERE layer = 'bronze' AND failed = 0) AS bronze_passed,
         bool_or(appended_twice) AS twice
  FROM gate_verdicts GROUP BY 1
)
SELECT dia, bronze_runs, silver_runs,
       CASE WHEN bronze_passed > 0 AND silver_runs = 0 THEN 'no_silver_gate'
            WHEN twice THEN 'appended_twice' END AS reason
FROM days
WHERE (bronze_passed > 0 AND silver_runs = 0) OR twice
