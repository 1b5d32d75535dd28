"""Operators that turn a web crawl into training data for language models.

All operators take documents with ``doc_id`` and ``text`` columns and follow the same conventions.
Rows with a null ID cannot be referenced and are dropped. Null text is treated as empty. Rows with
the same ID are treated as duplicates. Other columns are never read, regardless of their names.
Empty input produces empty output.
"""
