"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Operators take and return DataFrames. Unless documented otherwise, an operator preserves its input columns,
overwrites any that share a name with an output column, and returns an empty result for empty input.
"""
