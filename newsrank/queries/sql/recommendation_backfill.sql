-- uses: classify_links, clean_articles, categories
WITH visible AS (
    SELECT as_of, classify_links.*, as_of - news_date AS age,
           max(as_of - news_date) OVER (PARTITION BY as_of) AS greatest_age
    FROM classify_links
    JOIN clean_articles USING (new_id)
    JOIN (SELECT DATE '2022-07-04' + 7 * week::INTEGER AS as_of FROM range(7) AS weeks(week))
        ON news_date <= as_of
), sources AS (
    SELECT as_of, fuente, percent_rank() OVER (PARTITION BY as_of ORDER BY count(*)) AS reliability
    FROM visible
    WHERE fuente IS NOT NULL
    GROUP BY as_of, fuente
), scored AS (
    SELECT as_of, nit, new_id, categoria_2_f AS categoria,
           if(categoria_1 = 'Cliente', 2, 1) * coalesce(weight, 0.5)
               + (coalesce(reliability, 0)
                  + if(greatest_age = 0, 1, 1 - age::DOUBLE / greatest_age)) AS score1,
           coalesce(CASE categoria_2_f
               WHEN 'Macroeconomia'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_macroeconomico)
               WHEN 'Sostenibilidad'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_sostenibilidad)
               WHEN 'Innovacion'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_innovacion)
               WHEN 'Regulaciones'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_regulaciones)
               WHEN 'Alianzas'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_alianzas)
               WHEN 'Reputacion'
                   THEN percent_rank() OVER (PARTITION BY as_of ORDER BY ind_reputacion)
           END, 0) AS percentile
    FROM visible
    LEFT JOIN sources USING (as_of, fuente)
    LEFT JOIN categories ON label = categoria_2_f
    WHERE categoria_2_f <> 'Descartable'
)
SELECT * EXCLUDE (percentile),
       row_number() OVER (
           PARTITION BY as_of, nit ORDER BY score1 DESC, percentile DESC, new_id) AS recomendacion
FROM scored
QUALIFY recomendacion <= 3
