"""Reusable `DataFrame -> DataFrame` transformations, parameterized by column name."""
