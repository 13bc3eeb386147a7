"""Readers and writers: input tables, matrix folders, CSV exports, stores and report files."""
