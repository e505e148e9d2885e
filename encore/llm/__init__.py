"""Operators that prepare text for training language models: cleaning, de-duplication, selection,
mixing, tokenization and packing of whole document tables."""
