"""Preparation of text corpora for language-model training.

Near and exact duplicates, repeated passages, quality rules, URL filtering,
n-gram scoring, document sketches, WARC archives, source mixing and byte-level
BPE. Nothing else in the library imports this subpackage.
"""
