"""DataFrame-to-DataFrame operators: filters, search, histograms, rollup,
ingest validation and retention."""
