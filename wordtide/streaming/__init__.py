"""The continuous word-count job on Structured Streaming."""
