"""Preparation of text corpora for training language models.

Operators over a table of documents (``doc_id``, ``text``): secret scan,
quality scores, language identification, token counts, line and document
deduplication, benchmark decontamination, language-model scores and packing
into sequences. Each takes DataFrames and returns a DataFrame; ``queries``
binds them to the tables of a folder.
"""
