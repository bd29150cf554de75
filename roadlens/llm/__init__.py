"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages:
rules and a classifier for quality, exact and near duplicates, repeated
passages, benchmark leaks, personal data, licence notices, page text,
tokens and shards.  :mod:`roadlens.llm.queries` applies them to the tables of
a folder.
"""
