"""DataFrame -> DataFrame steps; no I/O."""
