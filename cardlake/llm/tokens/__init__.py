"""Compact binary storage for token ids."""
