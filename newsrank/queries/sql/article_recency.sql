-- uses: valid_links, clean_articles
SELECT new_id, news_date, dif_days,
       CASE WHEN greatest_age <> 0 THEN 1 - dif_days::DOUBLE / greatest_age
            WHEN dif_days IS NOT NULL THEN 1 END AS ind_reciente
FROM (
    SELECT new_id, news_date, DATE '2022-08-15' - news_date AS dif_days,
           DATE '2022-08-15' - min(news_date) OVER () AS greatest_age
    FROM clean_articles SEMI JOIN valid_links USING (new_id))
