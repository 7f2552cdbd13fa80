"""Readers and writers: named input tables, export files, landed API responses,
JSON id-list files and lossless CSV."""
