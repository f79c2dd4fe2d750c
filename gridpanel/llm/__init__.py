"""Operators that prepare a corpus of texts and embeddings for training language models.

Nothing else in gridpanel depends on this package. ``queries`` applies each operator to a directory
of input tables; the other modules take DataFrames.
"""

from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)
