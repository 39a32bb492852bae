"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Documents have an integer ``doc_id`` and a ``text`` column. Words are delimited by spaces and the
characters U+0009 to U+000D. Nothing else in the library depends on this package.
"""
