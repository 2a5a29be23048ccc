"""Text corpus preparation for language model training: extraction, filtering, deduplication, counting and mixing.

Nothing else in the library depends on this package.
"""
