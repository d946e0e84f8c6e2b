"""Operators that prepare text corpora for language-model training: fingerprints,
filters, deduplication, mixing, sharding, packing, token files and archives."""
