"""Readers, writers and the shared workspace."""
