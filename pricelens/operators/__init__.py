"""DataFrame -> DataFrame operators of the price index."""
