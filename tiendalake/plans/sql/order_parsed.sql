-- uses: bronze_orders
-- Bronze orders with the typed dates, status code and customer identity.
SELECT *,
       CASE WHEN regexp_full_match(fecha_orden, '(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?')
            THEN TRY_CAST(regexp_extract(fecha_orden, '^([0-9]{4})-', 1) || '-' ||
                          lpad(regexp_extract(fecha_orden, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-' ||
                          lpad(regexp_extract(fecha_orden, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0')
                          AS DATE) END AS fecha_orden_d,
       CASE WHEN regexp_full_match(fecha_entrega, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(substr(fecha_entrega, 7, 4) || '-' || substr(fecha_entrega, 4, 2) || '-' ||
                          substr(fecha_entrega, 1, 2) AS DATE) END AS fecha_entrega_d,
       CASE WHEN regexp_full_match(fecha_envio, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST('20' || substr(fecha_envio, 7, 2) || '-' || substr(fecha_envio, 4, 2) || '-' ||
                          substr(fecha_envio, 1, 2) AS DATE) END AS fecha_envio_d,
       CASE WHEN regexp_full_match(estado, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(estado) AS INTEGER) END AS estado_code,
       CASE WHEN regexp_full_match(string_split(cliente_code, '-')[1], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(string_split(cliente_code, '-')[1]) AS INTEGER) END AS cliente_id,
       CASE WHEN length(string_split(cliente_code, '-')[2]) < 8
            THEN lpad(string_split(cliente_code, '-')[2], 8, '0')
            ELSE string_split(cliente_code, '-')[2] END AS num_documento,
       array_to_string(list_transform(string_split(lower(trim(nombres)), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS nombres_t,
       array_to_string(list_transform(string_split(lower(trim(apellidos)), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS apellidos_t
FROM bronze_orders
