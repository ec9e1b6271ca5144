"""Preparing text corpora for language-model training: quality rules, repeated lines,
near duplicates, secrets, licences, toxicity, tokenizing, packing and token files.

Each module holds one operator that takes DataFrames and returns a DataFrame.
``queries`` applies the operators to the tables of a dataset folder.
"""
