"""Readers and writers: raw tables, CSV stores, the staging store and JDBC."""
