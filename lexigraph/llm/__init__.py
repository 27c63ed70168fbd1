"""Corpus preparation for training language models: quality rules and scores, duplicate
search, secret scanning, mixing, language-model scoring and tokenization."""
