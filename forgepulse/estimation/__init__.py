"""Mean estimation from random samples, to a requested relative tolerance."""
