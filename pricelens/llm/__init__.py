"""Preparation of text corpora: cleaning, de-duplication, mixing, packing, search."""
