"""Corpus preparation for language-model training: clean, scan, score, de-duplicate and encode text.

Every operator takes and returns DataFrames and runs over whole tables and
whole texts.  Nothing else in the library imports this package.
"""
