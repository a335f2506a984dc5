"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and reads only its documented columns, so extra columns never
collide with its internal ones. ``queries`` applies the operators to the tables in a data
directory. Nothing else in the library depends on this package.
"""
