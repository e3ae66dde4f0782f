"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own interface; :mod:`marquee.llm.jobs`
applies them to a folder of tables (``documents``, ``pages``, ``embeddings``,
``benchmark``, ``labels``).  Nothing outside this subpackage imports it.
"""
