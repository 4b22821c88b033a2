"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
returns one row per input row (including duplicates), treats null text as empty, and overwrites any
input column that has the same name as an output column.
"""
