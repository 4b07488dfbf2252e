"""Relational building blocks of the warehouse: staging, keys, dimensions, fact, checks."""
