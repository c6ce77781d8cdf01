"""Readers for the input tables, text logs and report files."""
