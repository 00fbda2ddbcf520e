-- uses: mention_counts, company_profiles, clean_articles, topic_counts
SELECT nit, nombre, new_id, news_url_absolute, news_init_date, news_final_date, news_title,
       mention_counts.* EXCLUDE (nit, new_id), per_article.* EXCLUDE (new_id), fuente
FROM mention_counts
JOIN company_profiles USING (nit)
JOIN clean_articles USING (new_id)
JOIN (
    SELECT new_id,
           max(if(topic = 'macroeconomicas', count_tittle, 0)) AS count_macroeconomicas_tittle,
           max(if(topic = 'macroeconomicas', count_text, 0)) AS count_macroeconomicas_text,
           max(if(topic = 'sostenibilidad', count_tittle, 0)) AS count_sostenibilidad_tittle,
           max(if(topic = 'sostenibilidad', count_text, 0)) AS count_sostenibilidad_text,
           max(if(topic = 'innovacion', count_tittle, 0)) AS count_innovacion_tittle,
           max(if(topic = 'innovacion', count_text, 0)) AS count_innovacion_text,
           max(if(topic = 'regulaciones', count_tittle, 0)) AS count_regulaciones_tittle,
           max(if(topic = 'regulaciones', count_text, 0)) AS count_regulaciones_text,
           max(if(topic = 'alianzas', count_tittle, 0)) AS count_alianzas_tittle,
           max(if(topic = 'alianzas', count_text, 0)) AS count_alianzas_text,
           max(if(topic = 'reputacion', count_tittle, 0)) AS count_reputacion_tittle,
           max(if(topic = 'reputacion', count_text, 0)) AS count_reputacion_text
    FROM clean_articles LEFT JOIN topic_counts USING (new_id)
    GROUP BY new_id) AS per_article USING (new_id)
