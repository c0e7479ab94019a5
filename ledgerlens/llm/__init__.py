"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents
(``doc_id, text, lang, source, n_chars``; other columns pass through or are
ignored); ``jobs`` applies them to stored tables.
"""
