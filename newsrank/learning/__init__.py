"""Models trained on the news, labels and ratings, as alternatives to hand-written rules."""
