-- Net sales of June 2023: the balances of account 411101's 8-character sub-accounts.
WITH e AS (
  SELECT DISTINCT ON (anio, mes, codigo_nivel8, centro_costo) *
  FROM ledger_entries WHERE anio = 2023 AND mes = 6 AND codigo_nivel6 = '411101'
), d AS (
  SELECT rtrim(cuenta) AS codigo, SUM(suma_debito) + SUM(suma_credito) AS saldo
  FROM e GROUP BY 1
)
SELECT CAST(SUM(saldo) FILTER (WHERE length(codigo) = 8) AS DECIMAL(28,4)) AS venta_neta FROM d
