"""Structured Streaming jobs: file sources, checkpointed table sinks with
guards against silent loss, and the people stream with its variants."""
