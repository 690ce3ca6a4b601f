"""Training-data preparation for language models: deduplication, filters, mixing, tokens.

Each module holds one operator that works on any DataFrame with an id and a text
(or vector, or url) column. ``queries`` applies them to a folder of tables.
"""
