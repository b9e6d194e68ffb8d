"""Heuristic text quality rules and a ledger of their results."""
