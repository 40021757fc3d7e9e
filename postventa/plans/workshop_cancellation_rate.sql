-- Orders opened and cancelled per zone, month and order type, and the cancellation rate.
WITH m AS (SELECT DISTINCT ON (nro_orden, sw) * FROM workshop_feed)
SELECT upper(rtrim(zona)) AS zona_norm, CAST(date_trunc('month', fecha) AS DATE) AS mes, tipo_orden,
       count(*) FILTER (WHERE sw = 1) AS aperturas, count(*) FILTER (WHERE sw = -1) AS anulaciones,
       CASE WHEN count(*) FILTER (WHERE sw = 1) > 0
            THEN count(*) FILTER (WHERE sw = -1) / count(*) FILTER (WHERE sw = 1) END AS tasa
FROM m GROUP BY 1, 2, 3
