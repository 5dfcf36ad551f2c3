"""Text preprocessing for language model training: archives, extraction, filtering, deduplication and tokenisation.

Nothing else in the library depends on this package. Annotation operators preserve all input rows and columns,
overwriting only columns that share a name with one of their outputs.
"""
