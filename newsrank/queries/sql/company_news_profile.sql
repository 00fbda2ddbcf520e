-- uses: company_profiles, categorization, clean_articles
SELECT nit, count(new_id) AS n_links,
       count(*) FILTER (participacion = 'Cliente') AS n_cliente,
       count(*) FILTER (participacion = 'Sector') AS n_sector,
       count(*) FILTER (categoria = 'Macroeconomia') AS n_macroeconomia,
       count(*) FILTER (categoria = 'Sostenibilidad') AS n_sostenibilidad,
       count(*) FILTER (categoria = 'Innovacion') AS n_innovacion,
       count(*) FILTER (categoria = 'Regulaciones') AS n_regulaciones,
       count(*) FILTER (categoria = 'Alianzas') AS n_alianzas,
       count(*) FILTER (categoria = 'Reputacion') AS n_reputacion,
       count(*) FILTER (categoria = 'Otra') AS n_otra,
       count(DISTINCT fuente) FILTER (categoria <> 'Descartable') AS n_sources,
       max(news_date) FILTER (categoria <> 'Descartable') AS latest_date
FROM company_profiles
LEFT JOIN categorization USING (nit)
LEFT JOIN clean_articles USING (new_id)
GROUP BY nit
