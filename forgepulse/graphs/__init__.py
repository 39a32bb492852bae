"""Popularity metrics based on the fork graph and the repository-actor graph."""
