-- Parties linked through equal trimmed tax ids or phones, clustered by the smallest id.
WITH RECURSIVE k AS (
  SELECT id, 'N:' || trim(nit) AS key FROM parties
  UNION SELECT id, 'T:' || trim(tel_1) FROM parties WHERE trim(tel_1) <> ''
), e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
c AS (SELECT a AS id, min(b) AS cluster FROM reach GROUP BY a)
SELECT id, cluster, count(*) OVER (PARTITION BY cluster) AS tamano FROM c
