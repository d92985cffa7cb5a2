"""Preparing text corpora for language-model training: filters, deduplication, decontamination, packing.

Each module holds one operator that takes and returns DataFrames. Operators
select the columns they need first, so extra columns of the input, whatever
their names, never disturb them.
"""
