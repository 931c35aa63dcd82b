"""DataFrame -> DataFrame operators, one module per kind of data work."""
