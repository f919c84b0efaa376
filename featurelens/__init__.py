"""featurelens: find out which columns of a large table matter for predicting a target, and why.

The library profiles and prepares a Spark DataFrame, scores every feature with several methods
(correlation, mutual information, random forest, gradient boosting, permutation and Shapley
values), merges the scores into one consensus ranking with confidence tiers and explanations,
and selects and exports a reduced dataset. Every operator takes and returns Spark DataFrames,
so the work runs on the cluster; only per-column statistics, small vocabularies and fitted
models ever reach the driver.
"""

__version__ = "0.1.0"
