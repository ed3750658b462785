-- uses: log_rule_rows
SELECT strftime(fecha_validacion, '%Y%m') AS mes, tabla, columna, regla,
       CAST(count(*) AS INTEGER) AS runs,
       CAST(count(*) FILTER (WHERE NOT cumple) AS INTEGER) AS failures,
       CAST(sum(TRY_CAST(trim(string_split(detalle, ': ')[-1]) AS BIGINT)) AS BIGINT) AS failed_records,
       max(fecha_validacion) FILTER (WHERE NOT cumple) AS last_failure
FROM log_rule_rows
GROUP BY ALL
