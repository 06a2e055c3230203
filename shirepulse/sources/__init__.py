"""Data sources: the paginated portal, the landing area, Parquet tables, the measure catalog and GeoJSON files."""
