-- uses: log_rule_rows
WITH latest AS (
  SELECT layer, max(fecha_validacion) AS fecha_validacion FROM log_rule_rows GROUP BY layer
), batch AS (
  SELECT r.*, row_number() OVER (ORDER BY r.first_id) AS ordinal
  FROM log_rule_rows r JOIN latest USING (layer, fecha_validacion)
)
SELECT id, tabla, columna, regla, cumple, detalle, timezone('UTC', fecha_validacion) AS fecha_validacion
FROM quality_log
UNION ALL
SELECT CAST((SELECT max(id) FROM quality_log) + ordinal AS BIGINT), tabla, columna, regla, cumple,
       detalle, fecha_validacion
FROM batch
