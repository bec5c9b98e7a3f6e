"""Row-level helpers that use only built-in expressions and work in both batch and streaming."""
