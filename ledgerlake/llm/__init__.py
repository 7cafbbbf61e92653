"""Operators that prepare document corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id, text,
lang, source, n_chars``): fingerprints, toxicity and quality scores, sharding,
URL filters, source mixing, decontamination, license scans, near-duplicates
and language-model scores.  ``queries`` applies them to whole tables.
"""
