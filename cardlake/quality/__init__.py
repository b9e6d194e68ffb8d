"""Data quality audits of the source data and the tables loaded from it."""
