"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator selects only the columns it needs,
so extra columns cannot cause name collisions. Ids may be null or duplicated; each duplicate row is counted
separately. Null text is treated as empty. ``queries`` applies the operators to stored tables.
"""
