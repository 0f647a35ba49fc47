"""crashstar: road-collision records to a star-schema warehouse, on Spark.

Landed feed pages, landed records or a message topic are checked, normalised
and loaded into dimension and fact tables with deterministic keys, so that
replaying any load changes nothing; reports and stored views read the star.
"""

__version__ = "0.1.0"
