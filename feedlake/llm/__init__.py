"""Preparation of text corpora for training language models.

Every module holds one operator with a general DataFrame interface and a thin job of
``(spark, folder)`` that runs it over a folder's tables. Nothing outside this package imports it.
"""
