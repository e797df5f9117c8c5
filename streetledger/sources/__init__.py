"""Readers that parse saved downloads, API responses and exports into typed rows."""
