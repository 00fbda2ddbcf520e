-- uses: categorization, recommendation
-- Both deliverables side by side.
SELECT categorization.*, recomendacion
FROM categorization LEFT JOIN recommendation USING (nit, new_id)
