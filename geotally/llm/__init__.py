"""Operators that clean, score, search and mix text corpora for model training."""
