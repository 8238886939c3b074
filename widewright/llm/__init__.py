"""Text operators for preparing language-model training data at scale.

Each module holds one operator with its own DataFrame interface, and a job
that applies it to a whole table.  Nothing else in the library depends on this
subpackage.
"""
