"""Schema definitions, readers and output tables."""
