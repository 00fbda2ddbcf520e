-- The six categories: lexicon key, label, score weight and tie order.
SELECT topic, label, weight::DOUBLE AS weight, tie_order
FROM (VALUES
    ('macroeconomicas', 'Macroeconomia', 2.0, 2),
    ('sostenibilidad', 'Sostenibilidad', 1.8, 1),
    ('innovacion', 'Innovacion', 1.7, 3),
    ('regulaciones', 'Regulaciones', 1.6, 4),
    ('alianzas', 'Alianzas', 1.4, 5),
    ('reputacion', 'Reputacion', 1.2, 6)
) AS listed(topic, label, weight, tie_order)
