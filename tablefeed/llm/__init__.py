"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface, and the job that
applies it to the ``documents`` table under a folder of tables.
"""
