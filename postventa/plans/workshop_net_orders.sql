-- Net workshop orders for Zona 1 from 2021-01-01 to 2023-12-31 (whole days).
WITH f AS (
  SELECT DISTINCT ON (nro_orden, sw) *
  FROM workshop_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1'
    AND CAST(fecha AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
)
SELECT CAST(GROUPING(tipo_orden, linea_vh, marca_vh) AS INTEGER) AS grouping_id,
       tipo_orden, linea_vh, marca_vh, CAST(SUM(sw) AS BIGINT) AS sw_total
FROM f
GROUP BY GROUPING SETS ((tipo_orden, linea_vh, marca_vh), (tipo_orden, marca_vh), (marca_vh),
                        (tipo_orden, linea_vh), (tipo_orden), ())
