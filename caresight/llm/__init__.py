"""Operators for preparing language-model training data from document tables.

Each module holds one operator with its own general interface; ``queries`` applies
them to the standard tables (documents, embeddings, pages, labels) of a folder.
Nothing outside this subpackage imports it.
"""
