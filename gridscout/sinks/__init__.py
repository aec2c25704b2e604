"""Writers of the job outputs: GeoJSON collections, feature lines and tables."""
