"""Preparing text corpora for language models: cleaning, deduplication, tokens, packing, sharding and search.

Every module is an operator over DataFrames of any schema; the columns it reads are arguments.
``jobs`` applies each operator to a folder of tables.
"""
