"""Training-data operators: scoring, sharding, filtering, fingerprints, deduplication and tokenizing.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the tables of a corpus folder.
"""
