-- uses: valid_links, company_profiles, clean_articles
SELECT nit, new_id,
       if(nombre <> '', len(string_split(title, lower(nombre))) - 1, 0)
           AS count_name_tittle,
       if(nombre <> '', len(string_split(body, lower(nombre))) - 1, 0)
           AS count_name_text,
       if(subsec <> '', len(string_split(title, lower(subsec))) - 1, 0)
           AS count_sect_tittle,
       if(subsec <> '', len(string_split(body, lower(subsec))) - 1, 0)
           AS count_sect_text,
       if(desc_ciuu_grupo <> '', len(string_split(title, lower(desc_ciuu_grupo))) - 1, 0)
           AS count_ciiu_tittle,
       if(desc_ciuu_grupo <> '', len(string_split(body, lower(desc_ciuu_grupo))) - 1, 0)
           AS count_ciiu_text
FROM valid_links
JOIN company_profiles USING (nit)
JOIN (SELECT new_id, lower(news_title) AS title, lower(news_text_content) AS body
      FROM clean_articles) USING (new_id)
