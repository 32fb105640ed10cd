"""Readers and writers: edge tables, edge-list text, legacy exports, random graphs."""
