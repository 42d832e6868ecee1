"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, web pages or
conversations, together with a function of ``(spark, root)`` that applies it to
the tables of a data folder.
"""
