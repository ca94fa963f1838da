"""Preparing documents and embeddings for language-model training."""
