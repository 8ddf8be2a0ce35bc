"""Operators that prepare web-scale text collections for language-model training."""
