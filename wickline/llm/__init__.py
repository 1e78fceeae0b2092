"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes the full text and
treats null text as empty. Operators that add columns overwrite columns of the same name and preserve all others.
"""
