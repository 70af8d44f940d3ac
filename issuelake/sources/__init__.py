"""Readers of landed tracker data and writers of the loaded tables."""
