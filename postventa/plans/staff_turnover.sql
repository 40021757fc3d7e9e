-- Monthly headcount, hires and leavers over all staff snapshots.
WITH p AS (SELECT DISTINCT cod_mf, CAST(date_trunc('month', fecha_cierre) AS DATE) AS mes FROM staff_months),
m AS (SELECT CAST(unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH)) AS DATE) AS mes FROM p)
SELECT m.mes,
       (SELECT count(*) FROM p WHERE p.mes = m.mes) AS plantilla,
       (SELECT count(*) FROM p WHERE p.mes = m.mes AND NOT EXISTS (SELECT 1 FROM p q WHERE q.cod_mf = p.cod_mf AND q.mes < m.mes)) AS altas,
       (SELECT count(*) FROM p WHERE p.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
          AND NOT EXISTS (SELECT 1 FROM p q WHERE q.cod_mf = p.cod_mf AND q.mes = m.mes)) AS bajas
FROM m
