"""Fraud, anomaly, segment and volume models."""
