"""Operators that prepare training data for language models.

Each module holds one operator with its general interface; ``queries`` applies
them to the stored tables. Nothing else in the library imports this package.
"""
