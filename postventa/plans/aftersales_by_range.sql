-- After-sales report for Zona 1 from 2021-01-01 to 2023-12-31: parts and net orders stacked.
WITH pr AS (
  SELECT * FROM parts_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1' AND CAST(fecha AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
), p AS (
  SELECT CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
         linea_negocio, original_alt, marca, canal, SUM(neto) AS neto
  FROM pr
  GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca, canal), (linea_negocio, original_alt, marca),
                          (linea_negocio, original_alt, canal), (linea_negocio, original_alt),
                          (linea_negocio, canal), (linea_negocio), (canal), ())
), f AS (
  SELECT DISTINCT ON (nro_orden, sw) *
  FROM workshop_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1' AND CAST(fecha AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
), w AS (
  SELECT CAST(GROUPING(tipo_orden, linea_vh, marca_vh) AS INTEGER) AS grouping_id,
         tipo_orden, linea_vh, marca_vh, SUM(sw) AS sw_total
  FROM f
  GROUP BY GROUPING SETS ((tipo_orden, linea_vh, marca_vh), (tipo_orden, marca_vh), (marca_vh),
                          (tipo_orden, linea_vh), (tipo_orden), ())
)
SELECT 'parts' AS section, grouping_id, linea_negocio AS r1, original_alt AS r2, marca AS r3, canal AS col,
       CAST(neto AS DECIMAL(26,4)) AS valor, DATE '2021-01-01' AS fecha_inicio, DATE '2023-12-31' AS fecha_fin
FROM p WHERE EXISTS (SELECT 1 FROM pr)
UNION ALL
SELECT 'workshop', grouping_id, tipo_orden, linea_vh, NULL, marca_vh,
       CAST(sw_total AS DECIMAL(26,4)), DATE '2021-01-01', DATE '2023-12-31'
FROM w WHERE EXISTS (SELECT 1 FROM f)
