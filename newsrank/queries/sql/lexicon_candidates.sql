-- uses: article_words, article_topics, lexicon_terms
SELECT *, row_number() OVER (PARTITION BY categoria_2 ORDER BY score DESC, word) AS place
FROM (
    SELECT categoria_2, word, n_topic, n_all,
           n_topic * ln((n_topic * (SELECT count(*) FROM article_topics)) / (n_all * topic_size))
               AS score
    FROM (SELECT categoria_2, word, count(*) AS n_topic
          FROM article_words JOIN article_topics USING (new_id) GROUP BY ALL)
    JOIN (SELECT word, count(*) AS n_all FROM article_words GROUP BY ALL) USING (word)
    JOIN (SELECT categoria_2, count(*) AS topic_size FROM article_topics GROUP BY ALL)
        USING (categoria_2))
WHERE categoria_2 <> 'Ninguna' AND length(word) >= 4 AND n_topic >= 3 AND score > 0
  AND word NOT IN (SELECT lower(term) || unnest(['', 's', 'es', 'ses']) FROM lexicon_terms)
QUALIFY place <= 20
