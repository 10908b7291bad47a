"""Readers and loaders for the repository relations."""
