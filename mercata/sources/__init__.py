"""Readers and writers: raw files, the processed layer, catalog tables and JDBC."""
