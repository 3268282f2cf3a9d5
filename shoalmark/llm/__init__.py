"""Operators that prepare text for training language models: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. Unless documented otherwise, null text is treated as empty, each input row
produces one output row, and an output column overwrites an input column of the same name. ``queries`` applies each
operator to its input table. Nothing outside this subpackage depends on it.
"""
