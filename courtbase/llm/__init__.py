"""Preparation of text corpora for training language models: cleaning, deduplication, tokenising, packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string
``text`` (other columns are ignored or carried along, whatever their names)
and returns a DataFrame. Operators that need more than one pass write small
intermediate tables below ``spark.checkpoint.dir``.
"""
