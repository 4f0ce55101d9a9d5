"""Preparation of language-model training data: filtering, deduplication, search and packing.

Every operator takes and returns DataFrames and works on any table that has the
columns it names; nothing else in the library depends on this subpackage.
"""
