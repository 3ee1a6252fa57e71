"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents: exact and near-duplicate removal,
quality and toxicity scores, language identification, license scans, filtering rules,
tokenization, sharding and sequence packing. ``queries`` applies them to a folder of tables.
"""
