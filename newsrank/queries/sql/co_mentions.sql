-- uses: company_pairs, naming_links, article_topics
WITH named AS (SELECT nit, count(*) AS n FROM naming_links GROUP BY nit)
SELECT nit_a, nit_b, count(*) AS n_articles,
       count(*) FILTER (categoria_2 = 'Alianzas') AS n_alliance,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM company_pairs
JOIN article_topics USING (new_id)
JOIN named AS a ON a.nit = nit_a
JOIN named AS b ON b.nit = nit_b
WHERE nit_a < nit_b
GROUP BY nit_a, nit_b, a.n, b.n
