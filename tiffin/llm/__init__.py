"""Operators that turn a text corpus into training data for language models.

Each operator reads only its documented columns. Unless stated otherwise, null text is treated as
empty, a null id is treated as a regular id, and every input row produces one output row.
Nothing else in the library depends on this package.
"""
