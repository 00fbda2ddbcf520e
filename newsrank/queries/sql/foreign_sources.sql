-- uses: clean_articles, relevant_links
SELECT host, if(contains(host, '.'), string_split(host, '.')[-1], '') AS extension,
       extension <> 'example' AS is_foreign,
       count(DISTINCT new_id) AS n_articles, count(nit) AS n_relevant
FROM (
    SELECT new_id,
           regexp_replace(regexp_replace(lower(fuente)[:-2], '^https?://', ''), ':[0-9]+$', '')
               AS host
    FROM clean_articles
    WHERE fuente IS NOT NULL)
LEFT JOIN relevant_links USING (new_id)
GROUP BY host
