-- Parent and sub-account totals of every account and month.
WITH e AS (
  SELECT DISTINCT ON (anio, mes, codigo_nivel8, centro_costo) * FROM ledger_entries
), g AS (
  SELECT GROUPING(anio, mes, codigo_nivel6, rtrim(cuenta)) AS gid, anio, mes, codigo_nivel6,
         rtrim(cuenta) AS cuenta_norm, MAX(descripcion_nivel6) AS d6, MAX(descripcion_nivel8) AS d8,
         CAST(SUM(suma_debito) AS DECIMAL(26,4)) AS debitos, CAST(SUM(suma_credito) AS DECIMAL(26,4)) AS creditos
  FROM e GROUP BY GROUPING SETS ((anio, mes, codigo_nivel6), (anio, mes, codigo_nivel6, rtrim(cuenta)))
)
SELECT anio, mes, codigo_nivel6, CASE WHEN gid <> 0 THEN 6 ELSE 8 END AS nivel,
       CASE WHEN gid <> 0 THEN codigo_nivel6 ELSE cuenta_norm END AS codigo,
       CASE WHEN gid <> 0 THEN d6 ELSE d8 END AS cuenta,
       debitos, creditos, CAST(debitos + creditos AS DECIMAL(27,4)) AS saldo
FROM g
