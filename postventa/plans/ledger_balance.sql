-- Account 411101 and its sub-accounts for June 2023.
WITH e AS (
  SELECT DISTINCT ON (anio, mes, codigo_nivel8, centro_costo) *
  FROM ledger_entries WHERE anio = 2023 AND mes = 6 AND codigo_nivel6 = '411101'
), g AS (
  SELECT GROUPING(codigo_nivel6, rtrim(cuenta)) AS gid, codigo_nivel6, rtrim(cuenta) AS cuenta_norm,
         MAX(descripcion_nivel6) AS d6, MAX(descripcion_nivel8) AS d8,
         CAST(SUM(suma_debito) AS DECIMAL(26,4)) AS debitos, CAST(SUM(suma_credito) AS DECIMAL(26,4)) AS creditos
  FROM e GROUP BY GROUPING SETS ((codigo_nivel6), (codigo_nivel6, rtrim(cuenta)))
)
SELECT CASE WHEN gid <> 0 THEN codigo_nivel6 ELSE cuenta_norm END AS codigo,
       CASE WHEN gid <> 0 THEN d6 ELSE d8 END AS cuenta,
       debitos, creditos, CAST(debitos + creditos AS DECIMAL(27,4)) AS saldo
FROM g
