-- Each distinct warranty list entry with its count and check status.
WITH h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_modificacion DESC) = 1), e AS (SELECT id_factura, id_orden, count(*) AS veces FROM warranty_invoices GROUP BY ALL)
SELECT e.id_factura, e.id_orden, e.veces,
       CASE WHEN e.id_factura IS NULL THEN 'SIN_FACTURA' WHEN d.id IS NULL THEN 'DESCONOCIDA'
            WHEN d.sw <> 1 THEN 'NO_FACTURA'
            WHEN e.id_orden IS NOT NULL AND e.id_orden IS DISTINCT FROM d.id_cot_cotizacion_sig THEN 'ORDEN_DISTINTA'
            ELSE 'OK' END AS estado
FROM e LEFT JOIN h d ON d.id = e.id_factura
