-- uses: clean_articles, topic_counts, categories
SELECT new_id,
       coalesce(max(intensity) FILTER (topic = 'macroeconomicas'), 0) AS ind_macroeconomico,
       coalesce(max(intensity) FILTER (topic = 'sostenibilidad'), 0) AS ind_sostenibilidad,
       coalesce(max(intensity) FILTER (topic = 'innovacion'), 0) AS ind_innovacion,
       coalesce(max(intensity) FILTER (topic = 'regulaciones'), 0) AS ind_regulaciones,
       coalesce(max(intensity) FILTER (topic = 'alianzas'), 0) AS ind_alianzas,
       coalesce(max(intensity) FILTER (topic = 'reputacion'), 0) AS ind_reputacion,
       coalesce(first(label ORDER BY intensity DESC, tie_order) FILTER (intensity > 0), 'Ninguna')
           AS categoria_2
FROM clean_articles
LEFT JOIN (SELECT *, 3 * count_tittle + count_text AS intensity
           FROM topic_counts JOIN categories USING (topic)) USING (new_id)
GROUP BY new_id
