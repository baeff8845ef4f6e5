"""Readers that turn raw inputs (text lines, JSON lines, XML lines, logs) into typed rows, and sinks."""
