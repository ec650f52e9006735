"""Preparing text for training language models: quality, duplicates, licences, tokens, packing and archives."""
