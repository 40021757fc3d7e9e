-- Orders in the workshop at 2023-06-30 18:00 per branch.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), o AS (
  SELECT * FROM h WHERE sw = 46 AND coalesce(anulada, 0) <> 4 AND fecha <= TIMESTAMP '2023-06-30 18:00:00'
    AND (fecha_cambio_status_final IS NULL OR fecha_cambio_status_final > TIMESTAMP '2023-06-30 18:00:00'))
SELECT o.id_cot_bodega, any_value(b.descripcion) AS bodega, count(*) AS abiertas, min(o.fecha) AS mas_antigua,
       avg(date_diff('day', CAST(o.fecha AS DATE), DATE '2023-06-30')) AS edad_promedio,
       count(*) FILTER (WHERE o.fecha_estimada < TIMESTAMP '2023-06-30 18:00:00') AS vencidas
FROM o LEFT JOIN branches b ON b.id = o.id_cot_bodega GROUP BY o.id_cot_bodega
