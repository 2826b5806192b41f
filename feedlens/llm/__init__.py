"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and any
other columns); ``queries`` applies them to a folder of tables. The rest of the library
does not depend on this subpackage.
"""
