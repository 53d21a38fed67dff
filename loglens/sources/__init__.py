"""Readers and writers: tables, message logs, the spool folder."""
