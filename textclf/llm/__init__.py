"""Operators that prepare training corpora: near copies, repeated passages, language,
toxicity, mixing, packing, sharding, archives and vector search.

Each operator is a module with its own general interface; ``jobs`` applies them to the
``documents``, ``embeddings``, ``pages`` and ``labels`` tables.
"""
