"""Column expressions: text, names, URLs, dates and lexicon matching."""
