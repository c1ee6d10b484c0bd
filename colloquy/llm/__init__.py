"""Preparing forum text and other documents as training data for language models."""
