"""panelcraft: churn analytics over monthly customer panels on Spark.

Labels, history and behaviour features, seeded sampling, boosted-tree
training with MLlib, profit-optimal contact cut-offs, run ensembles and
monthly data-quality profiles, all written as DataFrame operators.
"""

__version__ = "0.1.0"
