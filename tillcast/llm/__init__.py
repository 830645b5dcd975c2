"""Preparing text corpora for language-model training: scoring, de-duplication, cleaning, packing and placement."""
