"""Batch and streaming DataFrame operators of the word-count job and its reports."""
