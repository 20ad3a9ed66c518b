"""Readers and writers for files, tables and topics. Readers convert NaN to null."""
