"""Readers and writers: registry tables and files, export lines, scoring sheets,
state shapes, page documents, fetched files and vector tables."""
