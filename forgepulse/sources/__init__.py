"""I/O for the raw archive, persisted tables and shared scratch space."""
