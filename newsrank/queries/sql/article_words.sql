-- uses: clean_articles
-- How often each article holds each word.
SELECT new_id, word, count(*) AS n
FROM (
    SELECT new_id,
           unnest(regexp_extract_all(lower(news_title || ' ' || news_text_content), '\pL+')) AS word
    FROM clean_articles)
GROUP BY ALL
