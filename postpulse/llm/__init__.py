"""Preparation of text corpora for training language models, on DataFrames of documents."""
