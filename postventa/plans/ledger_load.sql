-- Control totals of the ledger loaded without repeats, per year and month.
WITH e AS (
  SELECT DISTINCT ON (anio, mes, codigo_nivel8, centro_costo) * FROM ledger_entries
)
SELECT anio, mes, COUNT(*) AS filas, CAST(SUM(suma_debito) AS DECIMAL(26,4)) AS debitos,
       CAST(SUM(suma_credito) AS DECIMAL(26,4)) AS creditos,
       COUNT(*) FILTER (WHERE suma_debito IS NULL OR suma_credito IS NULL) AS nulos
FROM e GROUP BY 1, 2
