"""DataFrame transformations for cleaning, joining, training, scoring, evaluation and reporting."""
