"""Readers: files, catalog tables, HTTP endpoints and workbooks."""
