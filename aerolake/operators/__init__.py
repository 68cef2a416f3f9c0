"""DataFrame-to-DataFrame building blocks: cleaning, grouping, ranking, zoning."""
