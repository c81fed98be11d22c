"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A corpus is a DataFrame with one row per document, a bigint ``doc_id`` column and a string ``text`` column.
"""
