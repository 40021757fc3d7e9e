-- Orders opened within 30 days of the delivery of the same vehicle's previous order.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), o AS (SELECT * FROM h WHERE sw = 46 AND id_cot_item_lote IS NOT NULL),
p AS (
  SELECT a.id, a.id_cot_item_lote, a.fecha,
         (SELECT b.id FROM o b WHERE b.id_cot_item_lote = a.id_cot_item_lote AND b.fecha < a.fecha
          ORDER BY b.fecha DESC, b.id DESC LIMIT 1) AS prev
  FROM o a)
SELECT p.id AS id_orden, p.id_cot_item_lote AS id_vehiculo, p.prev AS id_orden_previa,
       CAST(date_diff('day', CAST(q.fecha_cambio_status_final AS DATE), CAST(p.fecha AS DATE)) AS INTEGER) AS dias
FROM p JOIN o q ON q.id = p.prev
WHERE q.fecha_cambio_status_final IS NOT NULL AND q.fecha_cambio_status_final <= p.fecha
  AND p.fecha <= q.fecha_cambio_status_final + INTERVAL 30 DAY
