"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. ``queries`` runs each operator over a data
folder. See the README in this directory for how the operators fit together.
"""
