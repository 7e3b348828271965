"""A back-off majority-vote classifier built from aggregates.

For each feature, in order from most to least specific, learning computes the most
frequent label of the training rows sharing the feature value (a partial aggregate
and a small mode table). Prediction takes the first feature whose value was seen in
learning, falling back to the overall most frequent label, so every row gets a label
that occurred in learning. Mode tables are small (one row per feature value) and
are joined back with AQE choosing broadcast or shuffle at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productmaster.operators.modes import pick_mode


def holdout_flag(item_id: Column, prefixes: str = "01") -> Column:
    """Deterministic holdout: the item's lower-case hex MD5 begins with one of ``prefixes``."""
    first = F.substring(F.md5(F.coalesce(item_id, F.lit(""))), 1, 1)
    return F.coalesce(item_id.isNotNull() & first.isin(list(prefixes)), F.lit(False))


def fit_predict(
    train: DataFrame,
    score: DataFrame,
    label: str,
    features: Sequence[tuple[str, Column]],
    out: str = "prediction",
) -> DataFrame:
    """Learn label modes per feature on ``train`` and predict ``out`` for ``score``.

    ``features`` are (name, expression) pairs evaluated on both frames.
    """
    train_f = train.select(F.col(label).alias("_label"), *[expr.alias(name) for name, expr in features])
    scored = score.withColumns({name: expr for name, expr in features})
    preds = []
    for name, _ in features:
        mode = pick_mode(train_f.where(F.col(name).isNotNull()), [name], "_label", None, f"_p_{name}")
        scored = scored.join(mode, name, "left")
        preds.append(F.col(f"_p_{name}"))
    overall = pick_mode(train_f.withColumn("_all", F.lit(1)), ["_all"], "_label", None, "_p_all").select("_p_all")
    return scored.withColumn(out, F.coalesce(*preds, overall.scalar())).drop(
        *[f"_p_{name}" for name, _ in features], *[name for name, _ in features]
    )
