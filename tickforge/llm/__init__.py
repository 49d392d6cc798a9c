"""Corpus preparation for training data: duplicate removal, mixing, tokens, language and personal data."""
