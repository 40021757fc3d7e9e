-- Parts matrix of every month and zone.
WITH r AS (
  SELECT *, CAST(date_trunc('month', fecha) AS DATE) AS periodo,
         CASE upper(rtrim(zona)) WHEN 'ZONA 1' THEN 'Zona 1' WHEN 'ZONA 2' THEN 'Zona 2' WHEN 'ZONA 3' THEN 'Zona 3' END AS z
  FROM parts_feed WHERE upper(rtrim(zona)) IN ('ZONA 1', 'ZONA 2', 'ZONA 3')
)
SELECT periodo, z AS zona, CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
       linea_negocio, original_alt, marca, canal, CAST(SUM(neto) AS DECIMAL(26,4)) AS neto
FROM r
GROUP BY GROUPING SETS ((periodo, z, linea_negocio, original_alt, marca, canal), (periodo, z, linea_negocio, original_alt, marca),
                        (periodo, z, linea_negocio, original_alt, canal), (periodo, z, linea_negocio, original_alt),
                        (periodo, z, linea_negocio, canal), (periodo, z, linea_negocio), (periodo, z, canal), (periodo, z))
