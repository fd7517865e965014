"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``jobs`` applies them to a folder of Parquet tables.
"""
