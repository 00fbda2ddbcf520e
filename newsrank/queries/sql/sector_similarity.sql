-- uses: article_words, clean_articles, company_profiles, valid_links
WITH rarities AS (
    SELECT word, ln((SELECT count(*) FROM clean_articles) / count(*)) AS rarity
    FROM article_words
    GROUP BY word
    HAVING rarity > 0
), article_vectors AS (
    SELECT new_id, word,
           n * rarity / sqrt(sum((n * rarity) ** 2) OVER (PARTITION BY new_id)) AS weight
    FROM article_words JOIN rarities USING (word)
), company_words AS (
    SELECT nit, word, count(*) AS n
    FROM (
        SELECT nit, unnest(regexp_extract_all(
            lower(concat_ws(' ', desc_ciiu_division, desc_ciuu_grupo, desc_ciiuu_clase)), '\pL+'
        )) AS word
        FROM company_profiles)
    GROUP BY ALL
), company_vectors AS (
    SELECT nit, word, n * rarity / sqrt(sum((n * rarity) ** 2) OVER (PARTITION BY nit)) AS weight
    FROM company_words JOIN rarities USING (word)
)
SELECT nit, new_id, coalesce(sum(company_vectors.weight * article_vectors.weight), 0) AS similarity
FROM valid_links
LEFT JOIN company_vectors USING (nit)
LEFT JOIN article_vectors USING (new_id, word)
GROUP BY nit, new_id
