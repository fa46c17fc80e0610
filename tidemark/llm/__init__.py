"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents: filtering, removing
copies, labelling, scanning, packing and sharding.  Nothing else in the
library depends on this subpackage.
"""
