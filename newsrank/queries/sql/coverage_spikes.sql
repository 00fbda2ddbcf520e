-- uses: naming_links
SELECT *,
       (SELECT count(*) FROM naming_links AS earlier
        WHERE earlier.nit = daily.nit
          AND daily.news_date - earlier.news_date BETWEEN 1 AND 14) AS n_before
FROM (SELECT nit, news_date, count(*) AS n_articles
      FROM naming_links WHERE news_date IS NOT NULL GROUP BY ALL) AS daily
WHERE n_articles >= 3 AND 14 * n_articles >= 3 * n_before
