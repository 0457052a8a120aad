"""Relational operators over DataFrames: the people transform, type inference,
aggregates and sorts, merges keyed by id, version history and record linkage."""
