"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages): it
takes and returns DataFrames, keeps its intermediate tables in the session's
shared working folder, and has a thin job function ``(spark, data_dir)`` that
applies it to a whole table.
"""
