"""Model cards: JSON metadata on a training run's features, metrics and selected model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnpoint.operators.documents import parse_payload
from turnpoint.operators.frames import project

# The two model variants: one trained on all sources, the other on the monthly feeds only.
ALL_SOURCES_MODEL = "v3"
MONTHLY_MODEL = "monthly"
# Output name under which jobs store their model card.
CARD_NAME = "model_card"

_RUN_FIELDS = "label: STRING, n_features: INT, features: ARRAY<STRING>"
_TESTED_RUN_FIELDS = f"{_RUN_FIELDS}, auc: DOUBLE, f1: DOUBLE, test_year: INT"
CARD_SCHEMA = f"""STRUCT<
    winner: STRING,
    v3: STRUCT<{_TESTED_RUN_FIELDS}>,
    monthly: STRUCT<{_TESTED_RUN_FIELDS}, fold_auc: MAP<STRING, DOUBLE>>,
    retrained: STRUCT<{_RUN_FIELDS}, feature_point: STRING, fold_d_auc: DOUBLE>>"""


def summarize_cards(cards_df: DataFrame) -> DataFrame:
    """Return the key metrics of each valid card, flagging the latest with ``is_current``."""
    valid_df = _parse_valid_cards(cards_df)
    latest_card_id = valid_df.selectExpr(
        "max_by(card_id, struct(saved_at, card_id))"
    ).scalar()
    return project(
        valid_df,
        "card_id",
        winner=f"coalesce(document.winner, '{ALL_SOURCES_MODEL}')",
        v3_auc="document.v3.auc",
        monthly_auc="document.monthly.auc",
        delta_auc="document.monthly.auc - document.v3.auc",
        delta_f1="document.monthly.f1 - document.v3.f1",
        features="document.monthly.features",
        fold_auc="document.monthly.fold_auc",
        retrained_auc="document.retrained.fold_d_auc",
    ).withColumn("is_current", col("card_id") == latest_card_id)


def get_current_card(cards_df: DataFrame) -> dict[str, Any]:
    """Return the full payload of the latest valid card, or an empty dict if there is none."""
    (payload,) = (
        _parse_valid_cards(cards_df)
        .selectExpr("max_by(payload, struct(saved_at, card_id))")
        .first()
    )
    return json.loads(payload) if payload else {}


def get_serving_model(card: dict[str, Any]) -> str:
    """Return the model to serve: monthly if the card selects it, otherwise all-sources."""
    return MONTHLY_MODEL if card.get("winner") == MONTHLY_MODEL else ALL_SOURCES_MODEL


def build_card_entry(
    label: str,
    features: Sequence[str],
    auc: float | None,
    f1: float | None,
    test_year: int,
) -> dict[str, Any]:
    """Build an evaluated model's card entry; ``f1`` is the macro F1 over the three directions."""
    return {
        "label": label,
        "n_features": len(features),
        "auc": auc,
        "f1": f1,
        "test_year": test_year,
        "features": list(features),
    }


def _parse_valid_cards(cards_df: DataFrame) -> DataFrame:
    return parse_payload(cards_df, CARD_SCHEMA).filter("document IS NOT NULL")
