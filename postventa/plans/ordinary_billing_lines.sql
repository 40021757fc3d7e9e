-- Valid billing lines whose document is NOT IN the warranty list (SQL null semantics).
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT l.id, l.id_cot_cotizacion, v.sw, CAST(l.cantidad_und * v.sw AS DECIMAL(16,2)) AS cantidad_signada
FROM l JOIN v ON v.id = l.id_cot_cotizacion
WHERE l.id_cot_cotizacion NOT IN (SELECT id_factura FROM warranty_invoices)
