"""Data sources: stored tables, text files with their positional formats, and message topics."""
