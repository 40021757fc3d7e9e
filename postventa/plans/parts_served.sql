-- Parts issued to each work order within 2 days of its anchor and since the anchor.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), o AS (
  SELECT h.id, CASE WHEN p.id IS NOT NULL THEN h.fecha_cartera ELSE h.fecha END AS ancla
  FROM h LEFT JOIN parties p ON p.id = h.id_cot_cliente2 AND trim(p.razon_social) <> ''
  WHERE h.sw = 46
), d AS (
  SELECT id AS o, id AS d FROM o
  UNION
  SELECT o.id, h.id FROM o JOIN h ON h.id_cot_cotizacion_sig = o.id
)
SELECT o.id AS id_orden,
       CAST(coalesce(sum(l.cantidad) FILTER (WHERE l.fecha_tran >= o.ancla AND l.fecha_tran <= o.ancla + INTERVAL 2 DAY), 0)
            AS DECIMAL(20,2)) AS primer_servido,
       CAST(coalesce(sum(l.cantidad) FILTER (WHERE l.fecha_tran >= o.ancla), 0) AS DECIMAL(20,2)) AS servido_actual
FROM o LEFT JOIN d ON d.o = o.id LEFT JOIN l ON l.id_cot_cotizacion = d.d AND l.tipo_operacion = 'REPUESTOS'
GROUP BY o.id
