-- All branches of company 1.
SELECT DISTINCT id AS id_bodega FROM branches WHERE id_emp = 1
