"""Distribution drift between a data slice and a reference slice."""
