"""storefold: a retail ELT engine on Apache Spark.

Order change feeds, customer records, exchange rates and supplier catalog
files go in; a validated bronze layer, a cleaned staging layer, a star schema
and dashboard results come out. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.
"""

__all__ = ["session", "schemas"]
