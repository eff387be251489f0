"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames of documents (an integer id
and a text) or conversations, with a function that applies it to the tables of
a folder; nothing else in the package imports this subpackage.  Heavy text work
runs as numpy code over Arrow batches inside Spark tasks; Spark partitions,
shuffles, joins and stores everything else.
"""
