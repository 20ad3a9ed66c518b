"""Road-sensor analytics on Spark: ingest readings, train traffic condition models, score and report."""
