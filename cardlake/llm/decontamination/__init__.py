"""Benchmark decontamination: removal of documents that contain benchmark text."""
