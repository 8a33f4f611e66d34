"""Declared table schemas, file readers and writers."""
