"""Shared utilities for the text operators: word splitting, tokenisation, array helpers and materialisation."""
