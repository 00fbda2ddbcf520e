-- The usable terms of each topic with their position in its list.
SELECT topic, term, min(position) AS position
FROM (SELECT topic, unnest(terms) AS term, generate_subscripts(terms, 1) AS position
      FROM topic_lexicon)
WHERE term <> ''
GROUP BY ALL
