"""Readers and writers: catalogue tables, CSV folders and raw upload lines."""
