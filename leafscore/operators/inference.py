"""Zero-shot inference: one entailment logit per impact label for each name.

The classifier scores a premise (the ingredient name) against one hypothesis per
label, built from a template such as "The environmental CO2 impact of this
ingredient is {}".  Inference runs in ``mapInPandas`` over distinct names only,
so each name is scored once whatever the number of products using it, and the
names are spread over tasks by hash.  The model itself is pluggable: a factory
builds it once per Python worker and it maps a batch of (premise, hypothesis)
pairs to entailment logits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafscore.operators.classify import LABELS, TEMPLATES

# A scorer maps premises and hypotheses (same length) to entailment logits.
Scorer = Callable[[list[str], list[str]], np.ndarray]
ScorerFactory = Callable[[], Scorer]

LOGIT_SCHEMA = (
    "ingredient_name string, template string, model string, "
    "logit_low double, logit_medium double, logit_high double, scored_at timestamp_ntz"
)


def entailment_pipeline_factory(model_name: str = "valhalla/distilbart-mnli-12-1") -> ScorerFactory:
    """Factory for a Hugging Face NLI model (needs ``transformers`` and the weights)."""

    def build() -> Scorer:
        import torch
        from transformers import AutoModelForSequenceClassification, AutoTokenizer

        tok = AutoTokenizer.from_pretrained(model_name)
        mdl = AutoModelForSequenceClassification.from_pretrained(model_name).eval()
        entail = [i for i, lab in mdl.config.id2label.items() if lab.lower().startswith("entail")][0]

        def score(premises: list[str], hypotheses: list[str]) -> np.ndarray:
            with torch.no_grad():
                enc = tok(premises, hypotheses, return_tensors="pt", padding=True, truncation=True)
                return mdl(**enc).logits[:, entail].numpy()

        return score

    return build


def lexical_stand_in_factory() -> ScorerFactory:
    """A deterministic stand-in scorer for tests and dry runs (says nothing about real impact).

    It derives a logit from a hash of the (premise, hypothesis) pair, so runs are
    repeatable without model weights.
    """

    def build() -> Scorer:
        import zlib

        def score(premises: list[str], hypotheses: list[str]) -> np.ndarray:
            out = np.empty(len(premises))
            for i, (p, h) in enumerate(zip(premises, hypotheses)):
                out[i] = (zlib.crc32(f"{p}\x00{h}".encode()) % 2000) / 250.0 - 4.0
            return out

        return score

    return build


def zero_shot_inference(
    names: DataFrame,
    template: str = "database",
    factory: ScorerFactory | None = None,
    model_tag: str = "zero-shot-stand-in",
    batch_size: int = 32,
) -> DataFrame:
    """Entailment logits per distinct ``ingredient_name`` under one hypothesis template."""
    factory = factory or lexical_stand_in_factory()
    hypothesis = TEMPLATES.get(template, template)
    distinct = names.select("ingredient_name").where(F.col("ingredient_name").isNotNull()).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = factory()
        now = pd.Timestamp.now().floor("s")
        for pdf in batches:
            names_ = pdf["ingredient_name"].tolist()
            cols = {}
            for label in LABELS:
                logits = []
                for start in range(0, len(names_), batch_size):
                    chunk = names_[start : start + batch_size]
                    logits.append(scorer(chunk, [hypothesis.format(label)] * len(chunk)))
                cols[f"logit_{label}"] = np.concatenate(logits) if logits else np.empty(0)
            yield pd.DataFrame(
                {
                    "ingredient_name": names_,
                    "template": template,
                    "model": model_tag,
                    **cols,
                    "scored_at": now,
                }
            )

    return distinct.mapInPandas(run, LOGIT_SCHEMA)
