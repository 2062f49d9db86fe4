"""Writers: GeoJSON documents and the stored position and anomaly tables."""
