-- uses: categorization
SELECT * FROM categorization
