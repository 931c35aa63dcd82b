"""Operators that prepare text corpora for language-model training: cleaning,
deduplication, decontamination, mixing, sharding and token output.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this subpackage imports it."""
