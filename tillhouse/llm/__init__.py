"""Operators that turn a raw text corpus into training data for language models.

Each module implements all or part of a DataFrame transformation, and ``queries`` applies them to
the tables in a source directory. Nothing else in the library depends on this package.
"""
