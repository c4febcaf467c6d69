"""Readers and writers: declared table schemas, CSV, the speech corpus and header repair."""
