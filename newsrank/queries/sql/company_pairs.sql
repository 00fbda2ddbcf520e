-- uses: naming_links
-- Each ordered pair of different companies, once for every article that names both.
SELECT new_id, a.nit AS nit_a, b.nit AS nit_b
FROM naming_links AS a JOIN naming_links AS b USING (new_id)
WHERE a.nit <> b.nit
