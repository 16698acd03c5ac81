"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface, and a job that applies it to a
folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``).
"""
