"""Readers and writers: source files, databases, stored tables and published results."""
