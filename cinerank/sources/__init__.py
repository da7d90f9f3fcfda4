"""Readers and writers: input tables, landing files and the output table store."""
