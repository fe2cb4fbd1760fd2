"""Wrappers for user-supplied models, offline defaults, and models trained on the tables."""
