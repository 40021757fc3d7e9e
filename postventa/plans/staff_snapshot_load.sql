-- The snapshot without repeats, with its closing month.
SELECT CAST(date_trunc('month', fecha_cierre) AS DATE) AS periodo, cod_mf, fecha_cierre, nom_mf, cod_emp, desc_fco,
       sucursal, zona, u_marca
FROM (SELECT DISTINCT ON (cod_mf, fecha_cierre) * FROM staff_months)
