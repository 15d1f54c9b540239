"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as
empty, duplicate rows are separate documents, empty input produces empty output, and output columns overwrite input
columns of the same name. Nothing else in the library imports this subpackage.
"""
