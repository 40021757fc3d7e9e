-- Each work order with itself and its direct sub-orders.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT id AS id_orden, id AS id_documento FROM h WHERE sw = 46
UNION
SELECT o.id, d.id FROM h o JOIN h d ON d.id_cot_cotizacion_sig = o.id WHERE o.sw = 46 AND d.sw IN (2, 46)
