"""Reports on the inputs, the lexicon, the sources, the clients and the ranking."""
