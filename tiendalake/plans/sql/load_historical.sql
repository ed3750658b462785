-- uses: bronze_quality_gate, silver_quality_gate
SELECT * FROM bronze_quality_gate
UNION ALL
SELECT id + 6, tabla, columna, regla, cumple, detalle, fecha_validacion, veredicto
FROM silver_quality_gate
WHERE (SELECT bool_and(cumple) FROM bronze_quality_gate)
