"""Operators that prepare text for training language models, over tables of documents."""
