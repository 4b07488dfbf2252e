"""Readers for raw marketplace exports and landed CSV files."""
