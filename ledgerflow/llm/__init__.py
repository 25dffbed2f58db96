"""Operators that prepare text corpora and conversations for training language models.

Each module holds one operator and, at its end, the jobs that run it over the
tables of a folder.  Nothing else in the library depends on this subpackage.
"""
