"""DataFrame -> DataFrame operators over all series and assets at once."""
