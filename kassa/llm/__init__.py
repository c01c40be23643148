"""Preparation of text for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns); ``jobs`` runs them over a folder of tables.
"""
