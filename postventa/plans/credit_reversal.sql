-- Credit-note lines with minus the hours and price of the line they reverse.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), l AS (SELECT DISTINCT ON (id) * FROM doc_lines)
SELECT c.id, c.id_cot_cotizacion_item_dev AS id_original, CAST(-o.tiempo AS DECIMAL(10,2)) AS tiempo,
       CAST(-o.precio_cotizado AS DECIMAL(16,4)) AS valor_hora
FROM l c JOIN h ON h.id = c.id_cot_cotizacion AND h.sw = -1
LEFT JOIN l o ON o.id = c.id_cot_cotizacion_item_dev
