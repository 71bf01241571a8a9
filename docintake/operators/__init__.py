"""DataFrame -> DataFrame steps of the intake."""
