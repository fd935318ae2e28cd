"""Preparation of text corpora for training language models: cleaning, duplicate removal, mixing, encoding, search."""
