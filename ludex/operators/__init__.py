"""DataFrame -> DataFrame operators of the catalog jobs."""
