"""Operators that clean, score, deduplicate and tokenize text corpora for language-model training."""
