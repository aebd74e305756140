"""Readers and writers: survey tables, raw sample files, catalogs and sinks."""
