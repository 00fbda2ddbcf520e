-- uses: clean_articles, article_topics
WITH filed AS (
    SELECT new_id,
           lower(regexp_extract(
               news_url_absolute[strpos(news_url_absolute, fuente) + length(fuente):],
               '^([\pL-]+)/', 1)) AS section,
           categoria_2
    FROM clean_articles JOIN article_topics USING (new_id)
    WHERE section <> ''
), leaders AS (
    SELECT section, categoria_2 AS section_topic,
           count(*) / sum(count(*)) OVER (PARTITION BY section) AS section_share
    FROM filed
    GROUP BY section, categoria_2
    QUALIFY row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, categoria_2) = 1
)
SELECT * FROM filed JOIN leaders USING (section)
