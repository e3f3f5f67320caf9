"""Composed plans: feature table, preparation, training, scoring."""
