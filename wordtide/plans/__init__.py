"""Batch plans that answer what the streaming job emits, kept or dropped."""
