-- uses: count_table, article_topics
SELECT count_table.*,
       CASE WHEN greatest(count_name_tittle, count_name_text) > 0 THEN 'Cliente'
            WHEN greatest(count_sect_tittle, count_sect_text,
                          count_ciiu_tittle, count_ciiu_text) > 0 THEN 'Sector'
            ELSE 'No_aplica' END AS categoria_1,
       (ind_macroeconomico > 0)::INTEGER AS term_macroeconomicos,
       (ind_sostenibilidad > 0)::INTEGER AS term_sostenibilidad,
       (ind_innovacion > 0)::INTEGER AS term_innovacion,
       (ind_regulaciones > 0)::INTEGER AS term_regulaciones,
       (ind_alianzas > 0)::INTEGER AS term_alianzas,
       (ind_reputacion > 0)::INTEGER AS term_reputacion,
       article_topics.* EXCLUDE (new_id),
       if(categoria_1 = 'No_aplica', 'Descartable', replace(categoria_2, 'Ninguna', 'Otra'))
           AS categoria_2_f
FROM count_table JOIN article_topics USING (new_id)
