"""DataFrame -> DataFrame operators of the bus, shared by batch and streaming jobs."""
