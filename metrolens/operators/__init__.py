"""DataFrame -> DataFrame operators of the city-comparison domain."""
