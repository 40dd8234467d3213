"""Preparation of text corpora for training: cleaning, deduplication, decontamination, mixing and output."""
