"""Rescoring drift on made-up scorer rows: ties, failed scorings and single scorings."""

import datetime as dt

from leafscore.operators import classify as C
from leafscore.sources.tables import LABEL_LOGITS

T0 = dt.datetime(2026, 1, 1)
DAY = dt.timedelta(days=1)

# Made-up scorer output: (score_id, name, template, model, low, medium, high, scored_at).
ROWS = [
    (1, "Aqua", "database", "m", 3.0, 0.0, 0.0, T0),
    (2, "Aqua", "database", "m", 0.0, 0.0, 3.0, T0 + DAY),
    (3, "Aqua", "database", "m", None, None, None, T0 + 2 * DAY),
    (4, "Aqua", "csv", "m", 1.0, 0.0, 0.0, T0),
    (6, "Mica", "database", "m", 0.0, 2.0, 0.0, T0),
    (5, "Mica", "database", "m", 0.0, 3.0, 0.0, T0),
    (7, "Talc", "database", "m", 0.0, 0.0, 1.0, T0),
    (8, "Talc", "database", "m", None, 1.0, 2.0, T0 + DAY),
]


def test_rescoring_drift(spark):
    out = {(r.ingredient_name, r.template): r for r in C.rescoring_drift(spark.createDataFrame(ROWS, LABEL_LOGITS)).collect()}
    # Aqua/database: failed third scoring ignored, label moved from low to high.
    # Mica: same time, the smaller score_id is kept; both say medium.
    # Aqua/csv and Talc have a single usable scoring and give no row.
    assert set(out) == {("Aqua", "database"), ("Mica", "database")}
    aqua = out[("Aqua", "database")]
    assert (aqua.scorings, aqua.kept_label, aqua.latest_label, aqua.changed) == (2, "low", "high", True)
    assert aqua.latest_scored_at == T0 + DAY
    mica = out[("Mica", "database")]
    assert (mica.kept_label, mica.latest_label, mica.changed) == ("medium", "medium", False)
    assert mica.kept_confidence > mica.latest_confidence
