"""Relational operators of the pipeline, as pure DataFrame functions."""
