"""Operators that prepare text, page and embedding tables for training language models.

Nothing else in the library imports this subpackage.
"""
