-- uses: rank_links
SELECT nit, new_id, categoria, score1, recomendacion FROM rank_links WHERE recomendacion <= 3
