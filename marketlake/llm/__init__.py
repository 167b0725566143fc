"""Prepare text corpora for language models: filtering, deduplication, mixing, formatting and tokenization."""
