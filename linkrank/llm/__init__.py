"""Preprocessing of crawled text for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They all
treat null text as empty, process text of any length without truncation, and return an empty result
for empty input. Nothing else in the library depends on this package.
"""
