"""Preparation of text corpora for training language models.

One module per operation; each states its method, its result for odd rows and
how it stays bounded when one value holds a large share of the rows. ``jobs``
has the ready-made jobs over a folder of tables.
"""
