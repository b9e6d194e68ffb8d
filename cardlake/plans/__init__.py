"""Batch jobs that load data from bronze files into silver, gold, the catalog and the report."""
