-- Monthly balance per sub-account beside the previous calendar month's balance.
WITH e AS (
  SELECT DISTINCT ON (anio, mes, codigo_nivel8, centro_costo) * FROM ledger_entries
), m AS (
  SELECT rtrim(cuenta) AS cuenta_norm, anio, mes, anio * 12 + mes - 1 AS k,
         CAST(SUM(COALESCE(suma_debito, 0) + COALESCE(suma_credito, 0)) AS DECIMAL(27,4)) AS saldo
  FROM e GROUP BY 1, 2, 3
)
SELECT a.cuenta_norm, a.anio, a.mes, a.saldo, b.saldo AS saldo_anterior,
       CAST(a.saldo - b.saldo AS DECIMAL(28,4)) AS cambio
FROM m a LEFT JOIN m b ON b.cuenta_norm = a.cuenta_norm AND b.k = a.k - 1
