"""DataFrame -> DataFrame operators: cleaning, scoring, catalog merge, reports, themes, similarity, models."""
