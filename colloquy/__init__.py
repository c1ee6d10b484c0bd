"""colloquy: analytics over question-and-answer forum data on Apache Spark.

Users ask questions, follow and like them, and write threaded replies.  This package
offers keyed lookups, relationship joins, reply-thread navigation, engagement metrics,
leaderboards, integrity checks, bulk imports and batch saves as DataFrame operators
that run over whole tables.  `colloquy.jobs` holds one entry point per job, each
taking a SparkSession and the folder that holds the forum's tables.
"""

__version__ = "0.1.0"
