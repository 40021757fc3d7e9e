-- Feed rows registered more than 48 hours after the sale, per zone and month.
WITH r AS (
  SELECT upper(rtrim(zona)) AS zona_norm, CAST(date_trunc('month', fecha) AS DATE) AS mes, neto,
         date_diff('microsecond', fecha, registrado) AS delay_us
  FROM parts_feed
)
SELECT zona_norm, mes, COUNT(*) AS lineas,
       COUNT(*) FILTER (WHERE delay_us > 172800000000) AS tardias,
       CAST(SUM(neto) FILTER (WHERE delay_us > 172800000000) AS DECIMAL(26,4)) AS neto_tardio,
       MAX(CAST(floor(delay_us / 3600000000.0) AS BIGINT)) FILTER (WHERE delay_us > 172800000000) AS retraso_max_horas
FROM r
GROUP BY 1, 2
