SELECT DISTINCT term
FROM (SELECT unnest([desc_ciiu_division, desc_ciuu_grupo, desc_ciiuu_clase]) AS term FROM companies)
WHERE term IS NOT NULL
ORDER BY term
