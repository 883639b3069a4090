"""Operators that clean and balance a text corpus for language-model training."""
