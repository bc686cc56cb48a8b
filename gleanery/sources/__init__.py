"""Readers that parse files and stored lines into typed rows."""
