"""Readers and writers for stored tables, source files and exports."""
