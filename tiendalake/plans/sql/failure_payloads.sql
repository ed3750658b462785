-- uses: log_rule_rows
SELECT layer, fecha_validacion, CAST(count(*) AS INTEGER) AS n_failed,
       CAST(to_json(list({'tabla': tabla, 'columna': columna, 'regla': regla, 'cumple': cumple,
                          'detalle': detalle} ORDER BY first_id)) AS VARCHAR) AS payload
FROM log_rule_rows
WHERE NOT cumple
GROUP BY layer, fecha_validacion
