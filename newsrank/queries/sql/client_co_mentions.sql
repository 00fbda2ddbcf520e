-- uses: co_mentions
SELECT nit, if(nit_a = nit, nit_b, nit_a) AS partner, n_articles, n_alliance, overlap
FROM co_mentions
JOIN (
    SELECT nit FROM company_news WHERE nit IS NOT NULL
    GROUP BY nit ORDER BY count(*) DESC, nit LIMIT 1) ON nit IN (nit_a, nit_b)
