"""Preparation of text corpora for language-model training.

Each module holds one operation on DataFrames and the job that applies it to
a folder of tables: quality filtering, line and document deduplication,
source mixing, tokenisation, main-text extraction from HTML, URL filtering,
language-model scoring, conversation formatting and nearest-neighbour search.
"""
