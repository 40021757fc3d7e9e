-- Valid invoice lines billed at another price or a larger quantity than their order line.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines), v AS (SELECT * FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL)
SELECT i.id, o.id AS id_linea_orden, i.precio_cotizado AS precio_factura, o.precio_cotizado AS precio_orden,
       i.cantidad_und AS cantidad_factura, o.cantidad_und AS cantidad_orden
FROM l i JOIN v ON v.id = i.id_cot_cotizacion AND v.sw = 1
JOIN l o ON o.id = i.id_componenteprincipalest
WHERE i.precio_cotizado <> o.precio_cotizado OR i.cantidad_und > o.cantidad_und
