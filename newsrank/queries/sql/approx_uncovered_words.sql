-- uses: article_words, article_topics
SELECT word, sum(n)::BIGINT AS n_occurrences
FROM article_words JOIN article_topics USING (new_id)
WHERE categoria_2 = 'Ninguna' AND length(word) >= 4
GROUP BY word
QUALIFY 1000 * sum(n) >= sum(sum(n)) OVER ()
