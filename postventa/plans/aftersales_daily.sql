-- Daily after-sales report for Zona 1, month of 2023-06-15: parts and units stacked.
WITH p AS (
  SELECT CAST(GROUPING(linea_negocio, original_alt, marca, canal) AS INTEGER) AS grouping_id,
         linea_negocio, original_alt, marca, canal, SUM(neto) AS neto
  FROM parts_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1'
    AND fecha >= TIMESTAMP '2023-06-01 00:00:00' AND fecha < TIMESTAMP '2023-07-01 00:00:00'
  GROUP BY GROUPING SETS ((linea_negocio, original_alt, marca, canal), (linea_negocio, original_alt, marca),
                          (linea_negocio, original_alt, canal), (linea_negocio, original_alt),
                          (linea_negocio, canal), (linea_negocio), (canal), ())
), f AS (
  SELECT DISTINCT ON (nro_orden, sw) *
  FROM workshop_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1'
    AND fecha >= TIMESTAMP '2023-06-01 00:00:00' AND fecha < TIMESTAMP '2023-07-01 00:00:00'
), w AS (
  SELECT CAST(GROUPING(tipo_orden, linea_vh, marca_vh) AS INTEGER) AS grouping_id,
         tipo_orden, linea_vh, marca_vh, SUM(sw) AS unidades
  FROM f
  GROUP BY GROUPING SETS ((tipo_orden, linea_vh, marca_vh), (tipo_orden, marca_vh), (marca_vh),
                          (tipo_orden, linea_vh), (tipo_orden), ())
)
SELECT 'parts' AS section, grouping_id, linea_negocio AS r1, original_alt AS r2, marca AS r3, canal AS col,
       CAST(neto AS DECIMAL(26,4)) AS valor, DATE '2023-06-01' AS mes_inicio, DATE '2023-06-30' AS mes_fin
FROM p WHERE EXISTS (SELECT 1 FROM parts_feed WHERE upper(rtrim(zona)) = 'ZONA 1'
    AND fecha >= TIMESTAMP '2023-06-01 00:00:00' AND fecha < TIMESTAMP '2023-07-01 00:00:00')
UNION ALL
SELECT 'workshop', grouping_id, tipo_orden, linea_vh, NULL, marca_vh,
       CAST(unidades AS DECIMAL(26,4)), DATE '2023-06-01', DATE '2023-06-30'
FROM w WHERE EXISTS (SELECT 1 FROM f)
