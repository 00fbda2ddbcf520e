-- uses: mention_counts, discover_links
SELECT nit, count(*) AS n_links,
       count(*) FILTER (as_substring AND as_words) AS n_both,
       count(*) FILTER (as_substring AND NOT as_words) AS n_substring_only,
       count(*) FILTER (as_words AND NOT as_substring) AS n_word_only
FROM (
    SELECT nit, count_name_tittle + count_name_text > 0 AS as_substring,
           is_candidate IS NOT NULL AS as_words
    FROM mention_counts LEFT JOIN discover_links USING (nit, new_id))
GROUP BY nit
