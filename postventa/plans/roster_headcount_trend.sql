-- Roster headcount per month-end closing, company, zone and job category.
WITH r AS (
  SELECT DISTINCT ON (cod_mf, fecha_cierre) * FROM staff_months
  WHERE cod_emp IN (1, 2, 3, 10) AND upper(trim(u_linea_dist)) = 'T'
    AND CASE WHEN regexp_full_match(trim(u_linea_negocio), '[+-]?[0-9]+') THEN TRY_CAST(trim(u_linea_negocio) AS INTEGER) END = 5
    AND u_departamento IS NOT NULL
    AND upper(trim(desc_fco)) IN ('MECANICA / TECNICOS INTERNOS', 'COLISIÓN / TECNICOS INTERNOS',
        'MECANICA / SOPORTE ADMINISTRATIVO OPERATIVO', 'COLISIÓN / SOPORTE ADMINISTRATIVO OPERATIVO',
        'OTRAS MARCAS / OTRAS MARCAS')
), roster AS (
  SELECT cod_mf AS codigo_tecnico, nom_mf AS nombre, numero_doc AS nit, fec_ing_mf AS fecha_ingreso, fecha_cierre,
         CAST(CASE cod_emp WHEN 1 THEN 1 WHEN 3 THEN 1 WHEN 10 THEN 1 WHEN 2 THEN 3 END AS INTEGER) AS id_empresa,
         nom_emp AS empresa,
         CAST(CASE upper(trim(zona)) WHEN 'ZONA 1' THEN 1 WHEN 'ZONA 2' THEN 2 WHEN 'ZONA 3' THEN 3 END AS INTEGER) AS id_zona,
         zona,
         CAST(CASE upper(trim(u_marca)) WHEN 'CHEVROLET' THEN 1 WHEN 'GAC' THEN 2 WHEN 'VOLKSWAGEN' THEN 3 ELSE 1 END AS INTEGER) AS id_marca,
         u_marca AS marca, cod_pue AS puesto, sucursal AS cod_sucursal, unidad_organizativa, desc_fco,
         CAST(CASE CAST(CASE WHEN regexp_full_match(trim(sucursal), '[+-]?[0-9]+') THEN TRY_CAST(trim(sucursal) AS INTEGER) END AS INTEGER) WHEN 1 THEN 1217 WHEN 2 THEN 1238 WHEN 3 THEN 1227 WHEN 4 THEN 1232 WHEN 7 THEN 1222 WHEN 24 THEN 1183 WHEN 108 THEN 1183 WHEN 27 THEN 1203 WHEN 100 THEN 1203 WHEN 57 THEN 1159 WHEN 59 THEN 1161 WHEN 99 THEN 1188 WHEN 101 THEN 1198 WHEN 103 THEN 1198 WHEN 104 THEN 1208 WHEN 113 THEN 1243 WHEN 114 THEN 1302 WHEN 115 THEN 1303 WHEN 116 THEN 1212 END AS INTEGER) AS id_bodega_homologado
  FROM r)
SELECT fecha_cierre, id_empresa, id_zona, desc_fco, count(DISTINCT codigo_tecnico) AS plantilla
FROM roster
WHERE fecha_cierre = CAST(last_day(CAST(fecha_cierre AS DATE)) AS TIMESTAMP)
GROUP BY ALL
