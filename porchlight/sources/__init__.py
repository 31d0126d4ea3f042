"""Readers and writers for input tables, text directories, databases and the stores that jobs update."""
