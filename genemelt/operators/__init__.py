"""Operators that take DataFrames and paths and are independent of any dataset's layout."""
