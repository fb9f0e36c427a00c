"""Operators that prepare text corpora for training language models.

Most take a DataFrame of documents with a long `doc_id` and a string `text`; two take a DataFrame of
chat turns. Other columns are never read, so their names cannot collide, and the filters pass them
through unchanged.
"""
