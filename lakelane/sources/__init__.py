"""Readers, writers, landing folders and the catalog."""
