"""Detection of licences and rights statements in text."""
