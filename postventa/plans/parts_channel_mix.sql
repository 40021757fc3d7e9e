-- Net sales per zone, month and channel, and the channel's share of the zone's month.
WITH c AS (
  SELECT upper(rtrim(zona)) AS zona_norm, CAST(date_trunc('month', fecha) AS DATE) AS mes, canal, sum(neto) AS neto
  FROM parts_feed GROUP BY 1, 2, 3
)
SELECT zona_norm, mes, canal, CAST(neto AS DECIMAL(26,4)) AS neto,
       CASE WHEN sum(neto) OVER (PARTITION BY zona_norm, mes) <> 0
            THEN CAST(neto AS DOUBLE) / CAST(sum(neto) OVER (PARTITION BY zona_norm, mes) AS DOUBLE) END AS participacion
FROM c
