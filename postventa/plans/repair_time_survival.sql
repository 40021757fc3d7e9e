-- Kaplan-Meier estimate per branch, at 2024-01-01.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), o AS (
  SELECT id_cot_bodega, fecha, coalesce(fecha_cambio_status_final <= TIMESTAMP '2024-01-01', false) AS done, fecha_cambio_status_final AS fin
  FROM h WHERE sw = 46 AND coalesce(anulada, 0) <> 4 AND fecha < TIMESTAMP '2024-01-01'),
d AS (SELECT id_cot_bodega, done, date_diff('day', CAST(fecha AS DATE), CASE WHEN done THEN CAST(fin AS DATE) ELSE DATE '2024-01-01' END) AS dias
      FROM o WHERE NOT done OR fin >= fecha),
t AS (SELECT id_cot_bodega, dias, count(*) AS entregadas FROM d WHERE done GROUP BY 1, 2),
r AS (SELECT t.*, (SELECT count(*) FROM d WHERE d.id_cot_bodega = t.id_cot_bodega AND d.dias >= t.dias) AS en_riesgo FROM t)
SELECT id_cot_bodega, dias, en_riesgo, entregadas,
       product(1 - entregadas / en_riesgo) OVER (PARTITION BY id_cot_bodega ORDER BY dias) AS sin_entregar FROM r
