"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames. Nothing else in Wardbook imports this package.
"""
