-- Daily units per zone, order type, vehicle line and make.
WITH f AS (SELECT DISTINCT ON (nro_orden, sw) * FROM workshop_feed)
SELECT upper(rtrim(zona)) AS zona_norm, CAST(fecha AS DATE) AS dia, tipo_orden, linea_vh, marca_vh,
       CAST(SUM(sw) AS BIGINT) AS unidades
FROM f
GROUP BY 1, 2, 3, 4, 5
