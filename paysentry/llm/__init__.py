"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of texts; ``jobs`` applies them
to the tables of a data folder. Nothing else in the library imports this package.
"""
