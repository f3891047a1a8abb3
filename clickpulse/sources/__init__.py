"""Readers for landed topic tables, encoded topics and the schema registry."""
