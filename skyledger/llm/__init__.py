"""Preparing text corpora for language-model training: deduplication, filters, packing, sharding."""
