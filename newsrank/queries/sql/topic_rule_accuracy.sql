-- uses: hand_labels, article_topics
SELECT hand_label, replace(categoria_2, 'Ninguna', 'Otra') AS rule_label, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY hand_label) AS label_share
FROM hand_labels JOIN article_topics USING (new_id)
GROUP BY hand_label, categoria_2
