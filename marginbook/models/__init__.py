"""Statistical models of the deals.

All models are fitted without sampling. Spark aggregates the rows into sums or gradients and
collects only those aggregates, whose size depends on the model rather than on the data volume.
"""
