"""Preparation of training data for language models: scans, deduplication,
decontamination, tokenization and archives over tables of documents."""
