"""Readers and writers for tables, CSV files, text, images, model files and job outputs."""
