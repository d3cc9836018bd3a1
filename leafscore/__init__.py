"""leafscore: environmental-footprint ratings for consumer products, built on Spark.

The package turns raw product exports (JSON lines or whole JSON documents) into a
curated product / ingredient / link model, labels every distinct ingredient with a
zero-shot impact scorer, rolls the labels up into weighted product ratings and
offers data-quality checks and reporting tables.  Every step is a function from
DataFrames to DataFrames; the commands in :mod:`leafscore.plans` add the storage
side (append-only tables, checkpoints, CSV exchange files).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
