"""Structured Streaming jobs. Each takes streaming DataFrames and returns a writer for `runner.start`.

Transactions can arrive months late and must not be dropped, so watermarks cannot bound per-transaction
or per-card state. That state is kept in Parquet tables instead of the state store, so it grows on
shared storage rather than on executors. Each micro-batch then runs as a regular batch query, which,
unlike a stateful operator, can pre-aggregate and split hot keys.
"""
