"""Storage layer: files on shared storage, tables with atomic commits, catalog objects and CSV exports."""
