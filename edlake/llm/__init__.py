"""Preparation of text corpora for language models: filtering, deduplication,
decontamination, mixing, formatting and token files, as Spark jobs."""
