"""Corpus preparation for language-model training: archives, filters, duplicates,
quality, mixing, tokenisation and sharding of large document collections.

Nothing else in the package imports this subpackage.
"""
