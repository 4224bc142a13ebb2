"""DataFrame -> DataFrame operators over snapshot rows and hourly series."""
