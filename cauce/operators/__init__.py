"""Relational, profiling, cleaning, feature, model, evaluation and layout operators."""
