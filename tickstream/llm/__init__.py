"""Preparation of text corpora for language-model training: filters, copies, privacy, scoring, shards, sequences."""
