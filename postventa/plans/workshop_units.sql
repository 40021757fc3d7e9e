-- Workshop units of June 2023 for Zona 1: 6 grouping sets, copies of (nro_orden, sw) once.
WITH f AS (
  SELECT DISTINCT ON (nro_orden, sw) *
  FROM workshop_feed
  WHERE upper(rtrim(zona)) = 'ZONA 1'
    AND fecha >= TIMESTAMP '2023-06-01 00:00:00' AND fecha < TIMESTAMP '2023-07-01 00:00:00'
)
SELECT CAST(GROUPING(tipo_orden, linea_vh, marca_vh) AS INTEGER) AS grouping_id,
       tipo_orden, linea_vh, marca_vh, CAST(SUM(sw) AS BIGINT) AS unidades
FROM f
GROUP BY GROUPING SETS ((tipo_orden, linea_vh, marca_vh), (tipo_orden, marca_vh), (marca_vh),
                        (tipo_orden, linea_vh), (tipo_orden), ())
