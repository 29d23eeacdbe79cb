"""Readers and writers of raw topic logs and the schema registry."""
