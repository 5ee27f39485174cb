"""Readers: uploaded files, the service's tables and the content of uploads."""
