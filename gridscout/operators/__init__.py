"""DataFrame -> DataFrame operators of the mapping-hint jobs."""
