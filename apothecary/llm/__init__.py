"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents or conversations. ``jobs`` has a
ready-made job per operation taking ``(spark, folder)``.
"""
