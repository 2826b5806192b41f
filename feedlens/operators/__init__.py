"""Lazy DataFrame operators: reports, text processing and features."""
