-- tables: checked
-- uses: gold_fact, bronze_quality_gate, silver_quality_gate
SELECT * EXCLUDE (fecha_carga) FROM gold_fact
WHERE (SELECT bool_and(cumple) FROM bronze_quality_gate)
  AND (SELECT bool_and(cumple) FROM silver_quality_gate)
