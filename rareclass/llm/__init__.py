"""Operators that prepare text, chat and embedding tables for language-model training."""
