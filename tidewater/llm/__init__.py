"""Training-data preparation: deduplication, filtering, scoring, tokenising and
formatting of text corpora, as Spark jobs."""
