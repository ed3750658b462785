-- uses: log_rule_rows
SELECT layer, fecha_validacion, CAST(count(*) AS INTEGER) AS rules,
       CAST(count(*) FILTER (WHERE NOT cumple) AS INTEGER) AS failed,
       CASE WHEN count(*) FILTER (WHERE NOT cumple) = 0 THEN 'Validacion Exitosa' ELSE 'Falla Critica' END AS veredicto,
       max(copies) > 1 AS appended_twice
FROM log_rule_rows
GROUP BY layer, fecha_validacion
