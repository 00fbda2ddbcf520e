-- uses: classify_links
SELECT *,
       (n_relevant + 10 * (sum(n_relevant) OVER () / sum(n_links) OVER ())) / (n_links + 10)
           AS relevance_rate
FROM (
    SELECT fuente, count(*) AS n_links,
           count(*) FILTER (categoria_2_f <> 'Descartable') AS n_relevant
    FROM classify_links
    WHERE fuente IS NOT NULL
    GROUP BY fuente)
