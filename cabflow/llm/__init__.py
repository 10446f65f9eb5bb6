"""Preparing a text corpus for language-model training.

Every module holds one job over a table of documents (``doc_id``, ``text`` and any
other columns): licence notices, personal data, near duplicates, benchmark leaks,
line cleaning, toxicity, token counts, model scores, shuffling into shards and packing
into training sequences. Nothing outside this subpackage imports it.
"""
