-- Order lines billed for more than was ordered, net of credits.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines),
b AS (SELECT l.*, h.sw FROM l JOIN h ON h.id = l.id_cot_cotizacion WHERE h.sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL),
o AS (SELECT l.id AS id_linea_orden, h.id AS id_orden, abs(l.cantidad_und) AS pedido, abs(l.precio_cotizado) AS precio,
             (SELECT count(DISTINCT id_cot_cotizacion) FROM b WHERE b.sw = 1 AND b.id_componenteprincipalest = l.id) AS facturas,
             (SELECT sum(abs(cantidad_und)) FROM b WHERE b.sw = 1 AND b.id_componenteprincipalest = l.id) AS facturado,
             coalesce((SELECT sum(abs(c.cantidad_und)) FROM b c JOIN b i ON i.id = c.id_cot_cotizacion_item_dev
                       WHERE c.sw = -1 AND i.sw = 1 AND i.id_componenteprincipalest = l.id), 0) AS acreditado
      FROM l JOIN h ON h.id = l.id_cot_cotizacion WHERE h.sw IN (46, 2))
SELECT id_linea_orden, id_orden, facturas, pedido, facturado, acreditado, facturado - acreditado - pedido AS exceso,
       (facturado - acreditado - pedido) * precio AS valor
FROM o WHERE facturado - acreditado - pedido > 0
