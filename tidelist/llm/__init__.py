"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Nothing outside this subpackage imports it.
"""
