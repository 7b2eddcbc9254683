"""Preparation of text corpora for language-model training: filtering, scanning, deduplication,
mixing, tokenisation, scoring, vector search and web archives."""
