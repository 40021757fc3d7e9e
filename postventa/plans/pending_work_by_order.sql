-- Unbilled work and supplies of each work order and its direct sub-orders.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), f AS (
  SELECT id AS o, id AS d FROM h WHERE sw = 46
  UNION
  SELECT p.id, c.id FROM h p JOIN h c ON c.id_cot_cotizacion_sig = p.id WHERE p.sw = 46 AND c.sw IN (2, 46)
), x AS (
  SELECT f.o, l.facturar_a,
         CAST(abs(l.precio_cotizado) * abs(l.cantidad_und) AS DECIMAL(38,10)) AS net,
         CAST(l.precio_cotizado * l.cantidad_und * (1 + l.porcentaje_iva * 0.01) AS DECIMAL(38,10)) AS gross
  FROM f JOIN l ON l.id_cot_cotizacion = f.d
  WHERE NOT EXISTS (SELECT 1 FROM l b WHERE b.id_componenteprincipalest = l.id)
)
SELECT o.id AS id_orden,
       CAST(coalesce(sum(x.net) FILTER (WHERE x.facturar_a <> 'S'), 0) AS DECIMAL(38,10)) AS trabajo_neto,
       CAST(coalesce(sum(x.gross) FILTER (WHERE x.facturar_a <> 'S'), 0) AS DECIMAL(38,10)) AS trabajo_total,
       CAST(coalesce(sum(x.net) FILTER (WHERE x.facturar_a = 'S'), 0) AS DECIMAL(38,10)) AS insumo_neto,
       CAST(coalesce(sum(x.gross) FILTER (WHERE x.facturar_a = 'S'), 0) AS DECIMAL(38,10)) AS insumo_total
FROM h o LEFT JOIN x ON x.o = o.id WHERE o.sw = 46 GROUP BY o.id
