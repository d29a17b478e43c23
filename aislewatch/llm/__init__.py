"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` columns. Operators
that add columns overwrite input columns of the same name and pass all others through. Empty input
produces empty output. Nothing else in the library depends on this package.
"""
