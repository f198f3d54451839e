"""Preparing text for language-model training: cleaning, deduplication,
decontamination, scoring, search and tokenisation of document tables."""
