"""Statistical models of ratings, delivery times and order volume."""
