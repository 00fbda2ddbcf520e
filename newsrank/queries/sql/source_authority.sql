-- uses: naming_links
WITH RECURSIVE covers AS MATERIALIZED (
    SELECT DISTINCT fuente, nit FROM naming_links WHERE fuente IS NOT NULL
), walk(step, fuente, authority) AS (
    SELECT DISTINCT 0, fuente, 1::DOUBLE FROM covers
    UNION ALL
    SELECT step + 1, fuente, sum(standing) / sum(sum(standing)) OVER ()
    FROM (SELECT step, nit, sum(authority) AS standing
          FROM walk JOIN covers USING (fuente) WHERE step < 10 GROUP BY step, nit)
    JOIN covers USING (nit)
    GROUP BY step, fuente
)
SELECT fuente, count(*) AS n_clients, authority
FROM walk JOIN covers USING (fuente)
WHERE step = 10
GROUP BY fuente, authority
