"""Preparation of text corpora for language-model training.

Each module holds one operator that works on DataFrames; ``jobs`` applies them
to the tables of a corpus folder.
"""
