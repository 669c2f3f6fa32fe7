"""Readers for typed deliveries, raw text files, workbooks and the bank's database."""
