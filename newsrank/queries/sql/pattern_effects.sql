-- uses: pattern_counts
SELECT field, term, mode, count(*) AS n_links,
       count(*) FILTER (in_title + in_body > 0) AS n_mentioned,
       count(*) FILTER (in_title + in_body > 0 AND literal_title + literal_body = 0) AS n_gained,
       count(*) FILTER (in_title + in_body = 0 AND literal_title + literal_body > 0) AS n_lost
FROM pattern_counts
WHERE mode <> 'literal'
GROUP BY field, term, mode
