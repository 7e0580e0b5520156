"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to the tables of a data folder.  Per-text work runs in Arrow
batches inside tasks, everything that relates documents to each other runs as
joins and aggregations.
"""
