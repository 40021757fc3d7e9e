-- The twenty items with the highest net billed amount (ties: smaller id).
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL), s AS (
  SELECT l.id_cot_item, CAST(sum(abs(l.precio_cotizado) * abs(l.cantidad_und) * v.sw) AS DECIMAL(38,6)) AS neto
  FROM l JOIN v ON v.id = l.id_cot_cotizacion GROUP BY 1
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY neto DESC, id_cot_item) AS INTEGER) AS puesto FROM s)
SELECT r.puesto, r.id_cot_item, c.codigo, c.descripcion, r.neto
FROM r LEFT JOIN catalog c ON c.id = r.id_cot_item WHERE r.puesto <= 20
