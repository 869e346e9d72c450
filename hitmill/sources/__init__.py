"""Readers and writers: log files, uploads, archives, catalog tables, CSV and journals."""
