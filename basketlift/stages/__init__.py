"""Stages of the lift measurement pipeline, each implemented as a DataFrame transformation."""
