-- uses: categories
-- Each labelled article's most voted category.
SELECT new_id, categoria AS hand_label
FROM topic_labels
WHERE categoria = 'Otra' OR categoria IN (SELECT label FROM categories)
GROUP BY new_id, categoria
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY count(*) DESC, categoria) = 1
