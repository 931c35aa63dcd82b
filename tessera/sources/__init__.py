"""Readers and writers: text lines, stored objects, warehouse tables, image
folders, tensor tables and model weight tables."""
