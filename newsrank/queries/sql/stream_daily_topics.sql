-- uses: parsed_dates, topic_patterns
WITH marked AS MATERIALIZED (
    SELECT new_id, news_date,
           chr(1) || regexp_replace(lower(news_title),
               '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g') || chr(2) AS title,
           chr(1) || regexp_replace(lower(news_text_content),
               '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g') || chr(2) AS body
    FROM news JOIN parsed_dates USING (news_final_date)
    WHERE new_id IS NOT NULL AND news_date IS NOT NULL
), matched AS (
    SELECT new_id, news_date, topic,
           regexp_matches(title, terms || '(?:s|es|ses)?' || chr(2)) AS in_title,
           regexp_matches(body, terms || '(?:s|es|ses)?' || chr(2)) AS in_body
    FROM marked, topic_patterns
)
SELECT news_date, topic, count(DISTINCT new_id) AS n_articles,
       count(DISTINCT new_id) FILTER (in_title) AS n_headlines
FROM matched
WHERE in_title OR in_body
GROUP BY news_date, topic
