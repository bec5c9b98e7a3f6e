"""Prepare a text corpus for language-model training: filter, deduplicate, count and pack it.

Operators select only their documented input columns, so extra columns never cause name collisions.
Nothing else in the library depends on this package.
"""
