"""Operators that turn a raw text corpus into training data.

Language ID, chat formatting, near- and exact-duplicate removal, repeated
passage removal, tokenisation, packing, token storage, toxicity grading and
embedding near-duplicates. Each module holds one operator as functions over
DataFrames, and a thin job ``(spark, tables_dir) -> DataFrame`` over a whole
table.
"""
