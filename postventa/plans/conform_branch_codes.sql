-- HR branch codes with their number and the sales system's branch id.
SELECT sucursal, CAST(CASE WHEN regexp_full_match(trim(sucursal), '[+-]?[0-9]+') THEN TRY_CAST(trim(sucursal) AS INTEGER) END AS INTEGER) AS valor,
       CAST(CASE CAST(CASE WHEN regexp_full_match(trim(sucursal), '[+-]?[0-9]+') THEN TRY_CAST(trim(sucursal) AS INTEGER) END AS INTEGER) WHEN 1 THEN 1217 WHEN 2 THEN 1238 WHEN 3 THEN 1227 WHEN 4 THEN 1232 WHEN 7 THEN 1222 WHEN 24 THEN 1183 WHEN 108 THEN 1183 WHEN 27 THEN 1203 WHEN 100 THEN 1203 WHEN 57 THEN 1159 WHEN 59 THEN 1161 WHEN 99 THEN 1188 WHEN 101 THEN 1198 WHEN 103 THEN 1198 WHEN 104 THEN 1208 WHEN 113 THEN 1243 WHEN 114 THEN 1302 WHEN 115 THEN 1303 WHEN 116 THEN 1212 END AS INTEGER) AS id_bodega_homologado
FROM (SELECT DISTINCT sucursal FROM staff_months)
