"""Readers and writers: invoice lines, request and lookup tables, results files, JDBC."""
