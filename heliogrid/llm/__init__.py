"""Operators that turn raw documents and messages into language-model training data."""
