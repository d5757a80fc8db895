"""Training-text operators: sharding, deduplication, tokens, quality, packing.

Each operator takes a DataFrame of texts and keeps its other columns. `queries`
applies the operators to the ``documents`` table.
"""
