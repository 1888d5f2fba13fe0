"""Preparation of text corpora for language-model training: filters, de-duplication, search and packing."""
