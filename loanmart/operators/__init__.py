"""DataFrame-to-DataFrame operators: staging, enrichment, dimensions, the
monthly fact, incremental maintenance, data quality and analytics."""
