"""Text preprocessing for language model training: filtering, deduplication and tokenisation.

Documents are rows with a bigint ``doc_id`` and a ``text``. Every operator processes the full text,
passes other input columns through, and overwrites any that share a name with an output column.
Empty input produces empty output. Nothing else in the library depends on this package.
"""
