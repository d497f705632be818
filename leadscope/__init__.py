"""leadscope: audience lead-propensity analytics on Spark.

Raw ad-impression logs become per-visitor segment profiles, lead labels and
sparse features; L1 logistic models (one global, one per major metro) are
fitted as iterated Spark jobs, stored as tables and used to score every
visitor.  Every step is a DataFrame transformation that Catalyst plans and
Spark distributes; nothing is collected beyond small parameter tables and
model-sized vectors.
"""

__version__ = "0.1.0"
