"""Readers and writers: tables, feed captures, topic records, documents."""
