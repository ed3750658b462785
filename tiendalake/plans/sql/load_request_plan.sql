WITH parsed AS (
  SELECT request_id,
         CASE WHEN tipo_carga IN ('Historico', 'Incremental') THEN tipo_carga END AS mode,
         CASE WHEN regexp_full_match(fecha_carga, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(fecha_carga AS DATE) END AS as_of
  FROM load_requests
)
SELECT request_id, mode, as_of,
       strftime(date_trunc('month', as_of) - INTERVAL 2 MONTH, '%Y%m') AS cutoff,
       mode IS NOT NULL AND as_of IS NOT NULL AS valid
FROM parsed
