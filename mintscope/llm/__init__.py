"""Preparation of text for training language models: extraction, filtering,
deduplication, decontamination and tokenisation of large document tables."""
