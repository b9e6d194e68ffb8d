"""Packing of related documents into training sequences."""
