"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it; it uses only ``patronage.session`` from the rest.
"""
