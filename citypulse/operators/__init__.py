"""DataFrame -> DataFrame operators of the sensor analytics."""
