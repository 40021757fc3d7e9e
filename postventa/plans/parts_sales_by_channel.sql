-- Parts sales matrix for all three zones: 8 grouping sets, all dates.
SELECT CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
       linea_negocio, original_alt, marca, canal,
       CAST(SUM(neto) AS DECIMAL(26,4)) AS neto
FROM parts_feed
WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca, canal), (linea_negocio, original_alt, marca),
                        (linea_negocio, original_alt, canal), (linea_negocio, original_alt),
                        (linea_negocio, canal), (linea_negocio), (canal), ())
