"""Machine learning models trained on the shop's history. Features are Spark aggregates, and training is distributed.

Predictive models train only on data from before a cutoff date. For the holdout period that follows, they return the
actual outcome alongside each prediction so that the model can be evaluated.
"""
