"""Preparing text corpora for language-model training: cleaning, de-duplication,
tokenization, packing and sharding of a ``documents`` table at any size."""
