"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables.  Operators read only the columns they name, so
further columns, whatever they are called, pass by untouched.
"""
