"""Readers and writers for input tables, text files, versioned outputs and saved models."""
