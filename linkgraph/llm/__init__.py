"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents, embeddings or web
pages; ``jobs`` has the end-to-end jobs over a folder of parquet tables.  The
rest of the library does not depend on this package.
"""
