-- uses: company_profiles, valid_links
SELECT DISTINCT nombre FROM company_profiles SEMI JOIN valid_links USING (nit)
