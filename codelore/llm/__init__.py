"""Operators that prepare a text corpus for training language models.

They read `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding) or `pages`
(page_id, url), and ignore extra columns. Nothing else in the library imports this package.

Every operator returns an empty result for empty input. Texts are loaded whole and never split, so
a task needs memory on the order of tens of times the size of the longest text.
"""
