"""DataFrame -> DataFrame operators: ingest, features, aggregation, quality, measures, reports."""
