-- Work orders with a body-shop class attribute ('02...') and how many rows back it.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT o.id AS id_orden, count(*) AS filas
FROM h o JOIN doc_attributes a ON a.id_cot_cotizacion = o.id AND starts_with(a.campo_1, '02')
WHERE o.sw = 46 GROUP BY o.id
