"""Readers and writers for tables, text files, lexicon files and persisted job state."""
