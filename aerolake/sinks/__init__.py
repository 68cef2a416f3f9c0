"""Writers of dated, run-partitioned datasets."""
