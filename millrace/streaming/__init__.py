"""Structured Streaming jobs. Each takes a stream and a ``StreamRun`` and starts a query."""
