"""Spark-based profit-and-loss reporting for a business that buys, remodels and resells homes."""

from marginbook.ledger import Ledger
from marginbook.operators.periods import Period
from marginbook.policy import Policy
from marginbook.sources.publication import Publication
from marginbook.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Policy", "Publication", "Warehouse"]
