"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator
preserves all input rows and columns and adds its output columns. An output column overwrites an
input column of the same name; no other column names are reserved.
"""
