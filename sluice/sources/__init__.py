"""Readers: tables, text lines, gzip, CSV, directory listings and topics."""
