"""Operators that build training data from a text corpus. Not needed by the rest of the library."""
