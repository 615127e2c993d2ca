"""Readers for tables, files, brokers and other streams."""
