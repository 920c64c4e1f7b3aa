"""Readers and writers for the storage layers and file formats."""
