"""Jobs that prepare text and vectors for training language models.

Nothing outside this subpackage depends on it. Each module holds one operator over a DataFrame;
`queries` applies them to the tables of a folder.
"""
