"""DataFrame-to-DataFrame operators: decoding, spatial joins, the cell grid and Gi*."""
