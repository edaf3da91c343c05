"""Text corpus preprocessing for language-model training: cleaning, deduplication, scanning and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Operators that add columns overwrite existing columns of the same name and pass all others through
unchanged. Nothing else in the library depends on this subpackage.
"""
