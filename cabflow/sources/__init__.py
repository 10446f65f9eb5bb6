"""Readers for the trip tables, landed CSV text, the lake and JDBC tables."""
