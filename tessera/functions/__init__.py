"""Column expressions (``Column -> Column``) shared by batch and streaming jobs."""
