"""Preparing text corpora for training language models: language identification,
near-duplicate removal, benchmark decontamination, redaction, scoring, archives,
mixing and sharding. Nothing else in the library imports this subpackage."""
