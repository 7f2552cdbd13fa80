"""Preparation of text corpora for language-model training: sharding, packing,
filtering, extraction, de-duplication and token files."""
