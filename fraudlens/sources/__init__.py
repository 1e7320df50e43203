"""Readers and writers for all pipeline tables and files, on any Hadoop-compatible file system."""
