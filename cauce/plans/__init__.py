"""End-to-end jobs over the source tables."""
