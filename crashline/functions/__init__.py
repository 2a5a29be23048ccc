"""Column expressions for parsing, missing values, geospatial calculations and injury severity."""
