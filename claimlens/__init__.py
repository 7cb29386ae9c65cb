"""claimlens: a Spark-native claims-denial warehouse.

Raw claim exports and dimension files are deduplicated, typed, validated and
loaded into a star schema (``plans``); the star is then queried by fixed
analyses, sliceable measures and report datasets (``operators``).  Everything
is expressed with DataFrame operations so Catalyst plans it for a cluster.
"""

__version__ = "0.1.0"
