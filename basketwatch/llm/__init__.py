"""Preparing crawled text for language-model training: extraction, filtering, deduplication, tokenization and search."""
