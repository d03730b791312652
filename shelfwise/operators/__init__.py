"""DataFrame-to-DataFrame building blocks and reports of the chain.

Dimension joins carry no broadcast hints: Spark broadcasts a side when its
estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` (checked at
planning from file sizes and again at run time by adaptive execution) and
falls back to a sort-merge join beyond it, so nothing that grows with the
data is ever forced into memory.
"""
