"""DataFrame transformations that make up the recommender pipeline."""
