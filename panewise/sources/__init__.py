"""Readers for logs, files, databases, stores and literals. All take an explicit schema."""
