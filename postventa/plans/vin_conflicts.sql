-- VINs held by two or more vehicle records.
SELECT upper(trim(vin)) AS vin_norm, count(*) AS registros, min(id) AS primer_id, max(id) AS ultimo_id,
       count(DISTINCT upper(regexp_replace(placa, '[-\s]', '', 'g'))) AS placas
FROM vehicles GROUP BY 1 HAVING count(*) >= 2
