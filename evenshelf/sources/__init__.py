"""Readers and writers for input tables, line-delimited files, mirrors and saved indexes."""
