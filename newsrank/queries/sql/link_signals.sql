-- uses: relevant_links, source_reliability, article_recency
SELECT nit, nombre, new_id, fuente, news_url_absolute, news_init_date, news_final_date,
       relevant_links.news_date::TIMESTAMP AS fecha_new, news_title,
       percentiles.* EXCLUDE (nit, new_id),
       categoria_1 AS participacion, categoria_2_f AS categoria, cnt_noticias,
       coalesce(rank_fiabilidad_fuente, 0) AS rank_fiabilidad_fuente, ind_reciente
FROM relevant_links
JOIN (SELECT nit, new_id, percent_rank() OVER (ORDER BY COLUMNS('^ind_.*')) AS "rank_\0"
      FROM relevant_links) AS percentiles USING (nit, new_id)
JOIN article_recency USING (new_id)
LEFT JOIN source_reliability USING (fuente)
