-- Document lines without repeats whose document exists, with their exact net amount.
WITH l AS (SELECT DISTINCT ON (id) * FROM doc_lines)
SELECT id, id_cot_cotizacion, id_cot_item, facturar_a, tipo_operacion, cantidad_und, precio_cotizado, porcentaje_iva,
       fecha_tran, CAST(precio_cotizado * cantidad_und AS DECIMAL(27,6)) AS neto
FROM l WHERE id_cot_cotizacion IN (SELECT id FROM doc_headers)
