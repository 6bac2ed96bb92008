"""Streaming sources, the query runner and incrementally updated tables."""
