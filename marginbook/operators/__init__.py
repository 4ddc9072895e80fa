"""DataFrame transformations. Monetary amounts use exact decimal types throughout.

The operators share three main schemas:

* *deals*: tracker rows. Preparation keeps only sold deals, with ``month`` and reporting ``region``.
* *facts*: one row per view and prepared deal, with a column for each statement line.
* *statement*: one row per view, region (or total) and month, with a column for each line.

Lines are kept in wide format for as long as possible, so ratios are simple row-level expressions
and shuffles move one row instead of 48.
"""
