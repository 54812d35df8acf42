"""Operators that prepare text and embeddings for training language models. See README.md in this folder.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``. Nothing else
in the library depends on this package.
"""
