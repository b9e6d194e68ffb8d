"""Removal of near-duplicate documents and repeated passages."""
