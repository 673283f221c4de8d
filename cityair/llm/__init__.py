"""Operators that turn a document collection into language-model training data."""
