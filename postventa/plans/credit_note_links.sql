-- Credit notes with their original invoice's id, fiscal number and type.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)
SELECT n.id, n.id_factura_origen AS id_factura,
       CASE WHEN i.id IS NULL THEN '' ELSE substr(coalesce(b.ecu_establecimiento, ''), 1, 4)
            || substr(coalesce(i.ecu_emision, ''), 1, 4)
            || right('000000000' || CAST(i.numero_cotizacion AS VARCHAR), 9) END AS factura,
       CASE WHEN i.id IS NULL THEN '' ELSE coalesce(i.tipo_descripcion, '') END AS concepto
FROM h n LEFT JOIN h i ON i.id = n.id_factura_origen LEFT JOIN branches b ON b.id = i.id_cot_bodega
WHERE n.sw = -1
