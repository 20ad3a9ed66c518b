"""Features, classifiers and experiments, built from standard Spark ML stages."""
