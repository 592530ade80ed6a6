"""Preparation of language-model training text: scoring, filtering, searching,
de-duplicating and mixing large document tables.

Each module holds one operator with a general interface over DataFrames and a
``*_query(spark, sf_dir)`` function that applies it to the stored tables.
"""
