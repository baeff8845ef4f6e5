"""Structured Streaming jobs: each reads a table folder as a file stream, keeps its state in
a reliable checkpoint, runs until the available input is drained and can be restarted."""
