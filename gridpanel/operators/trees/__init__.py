"""Tree ensembles, trained for all hyperparameter combinations and folds in shared passes.

MLlib fits one model at a time and collects each forest in driver memory. A grid search would
take tens of thousands of Spark jobs that way, and a forest of unlimited depth, which grows
with the data, would not fit in memory. These learners keep the rows in blocks on the
executors and aggregate split histograms across them, for all models at once.
"""

from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)
