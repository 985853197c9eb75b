"""Readers and writers for the panel, score files, trial histories and reports."""
