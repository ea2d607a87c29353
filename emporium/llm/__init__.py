"""Preparing text corpora for training language models.

Each module is one operator over a table of documents, pages or vectors;
:mod:`emporium.llm.queries` applies them to the tables of one folder.
"""
