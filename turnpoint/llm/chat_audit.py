"""Parse and hash formatted conversations to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnpoint.llm.chat import parse_turns, to_batches, iter_rows, unescape

DIGEST_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT,
    loss_sha256 STRING, formatted_chars BIGINT, n_tokens BIGINT, n_attachments BIGINT"""


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Return one `DIGEST_SCHEMA` row per conversation, using only `format_conversations` output.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is
    sequential, so one task streams a conversation's segments in order, with only a few in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))
    ordered = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "piece"
    )
    return ordered.mapInArrow(
        lambda batches: to_batches(_compute_digests(iter_rows(batches)), schema),
        DIGEST_SCHEMA,
    )


def _compute_digests(segments: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter()
        for segment in conv_segments:
            text, spans = segment["text"], segment["loss_spans"]
            turn_texts = [f"{role}\n{content}\n" for role, content in parse_turns(text)]
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update("".join(turn_texts).encode())
            loss_hash.update(loss_text.encode())
            totals.update(
                n_turns=len(turn_texts),
                loss_chars=len(loss_text),
                formatted_chars=len(text),
                n_tokens=segment["n_tokens"],
                n_attachments=len(segment["attachments"]),
            )
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}
