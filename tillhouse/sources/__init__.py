"""Readers and writers for source files, stored datasets, exports and dumps."""
