"""Preparation of text for language-model training: filters, deduplication, archives and mixing."""
