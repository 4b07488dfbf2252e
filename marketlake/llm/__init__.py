"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  Each operator takes a DataFrame with a
``text`` column, never mutates it, and states what it does with nulls and empty texts.
"""
