"""Preparation of text for training language models: filters, de-duplication, scoring, mixing, packing, search."""
