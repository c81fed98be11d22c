"""Readers that parse stored tables and landed files into typed rows and report rejected input."""
