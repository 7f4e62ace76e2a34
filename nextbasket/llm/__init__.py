"""Jobs that prepare text for training language models.

Every module holds one operation on documents, pages, conversations or
vectors; ``queries`` applies each of them to the tables of a data folder.
Nothing else in the library depends on this subpackage.
"""
