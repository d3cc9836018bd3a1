"""The curated model derived from the raw store and the scorer output.

:class:`FootprintModel` wires the operators into one lazily built lineage:

    raw rows -> products (+ mentions, links) -> registry
    scorer logits -> predictions -> labels (registry names, thresholded)
    links + labels -> scored links -> product ratings

Products, mentions and links all come from one narrow pass over the raw rows.
Several outputs read that pass more than once (ratings need both the links and
the registry), so when the model has a workspace folder the pass is written
there once as Parquet and read back: the expensive text rules run once, and the
lineage of every later stage starts from durable files instead of being
recomputed after an executor loss.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.operators import classify as C
from leafscore.operators import impact as I
from leafscore.operators import ingredients as G
from leafscore.operators import products as P
from leafscore.sources.tables import deal_out

PARSED_COLUMNS = ["raw_id", *P.PRODUCT_COLUMNS, "mentions", "links", "has_ingredients"]


class FootprintModel:
    """Lazily built tables of one rating run over ``raw`` rows and scorer ``logits``."""

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        logits: DataFrame | None = None,
        workspace: str | None = None,
        run_time: dt.datetime | None = None,
        template: str = "database",
        threshold: float = C.DEFAULT_THRESHOLD,
        use_threshold: bool = True,
    ):
        self.spark = spark
        self.raw = raw
        self.logits = logits
        self.workspace = workspace
        self.run_time = run_time or dt.datetime.now().replace(microsecond=0)
        self.template = template
        self.threshold = threshold
        self.use_threshold = use_threshold

    @property
    def now(self):
        return F.lit(self.run_time).cast("timestamp_ntz")

    # -- products and ingredients ------------------------------------------

    @cached_property
    def parsed(self) -> DataFrame:
        raw = self.raw if self.workspace is None else deal_out(self.raw)
        rows = G.with_links(G.with_mentions(P.build_product_rows(raw))).select(*PARSED_COLUMNS)
        if self.workspace is None:
            return rows
        path = f"{self.workspace}/parsed_products"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def products(self) -> DataFrame:
        return self.parsed.select("raw_id", *P.PRODUCT_COLUMNS, "has_ingredients")

    @cached_property
    def mentions(self) -> DataFrame:
        return G.mention_rows(self.parsed)

    @cached_property
    def links(self) -> DataFrame:
        return G.link_rows(self.parsed)

    @cached_property
    def registry(self) -> DataFrame:
        return G.build_ingredients(self.mentions)

    # -- labels -------------------------------------------------------------

    @cached_property
    def predictions(self) -> DataFrame:
        if self.logits is None:
            raise ValueError("this model has no scorer output")
        return C.classify_ingredients(self.logits)

    @cached_property
    def registry_predictions(self) -> DataFrame:
        """Predictions of the model's template for registry names, before the threshold."""
        return C.registry_predictions(self.predictions, self.registry, self.template)

    @cached_property
    def labels(self) -> DataFrame:
        kept = C.confidence_filter(self.predictions, self.template, self.threshold, self.use_threshold)
        return C.resolve_labels(kept, self.registry).withColumn("created_at", self.now)

    # -- ratings ------------------------------------------------------------

    @cached_property
    def scored(self) -> DataFrame:
        return I.scored_links(self.links, self.products, self.labels)

    @cached_property
    def ratings(self) -> DataFrame:
        return I.product_impact(self.scored).withColumn("updated_at", self.now)

    def rated(self, policy: str) -> DataFrame:
        if policy == "neutral":
            return I.product_impact_neutral(self.links, self.labels)
        return I.rollup(self.scored, policy)
