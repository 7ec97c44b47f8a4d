"""Flatten conversations of text, image, audio and document parts into training text.

A turn is serialised as ``<turn>role<says>content</turn>`` plus a newline. An attachment becomes a
numbered placeholder such as ``<image:1>``. Literal markers in the input are escaped with a
backslash after the ``<``, which `unescape` removes. All other text is unchanged.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnpoint.operators.frames import derive, project

SEGMENT_SCHEMA = """conv_id BIGINT, block BIGINT, piece INT, n_turns INT, text STRING, n_tokens BIGINT,
    loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,
    attachments ARRAY<STRUCT<placeholder: STRING, kind: STRING, uri: STRING, char_offset: BIGINT,
        token_offset: BIGINT, n_tokens: BIGINT>>"""

_MARKER_NAME_PATTERN = r"(?:/?turn|says|(?:image|audio|document):[0-9]+)>"
_MARKER_START_PATTERN = re.compile(rf"<(?=\\*{_MARKER_NAME_PATTERN})")
_ESCAPED_MARKER_PATTERN = re.compile(rf"<\\(?=\\*{_MARKER_NAME_PATTERN})")
_PLACEHOLDER_PATTERN = re.compile(r"<(?:image|audio|document):[0-9]+>")
_TURN_PATTERN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)

_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex applied before byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BATCH_ROWS = 256
_LAST_BLOCK = (1 << 63) - 1


@dataclass(frozen=True)
class MediaTokenRates:
    """Encoder settings that determine an attachment's token count."""

    patch_pixels: int = 28
    max_image_side: int = 1792
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256


@dataclass(frozen=True)
class TextPart:
    """Text content within a turn."""

    text: str | None

    def accept(self, visitor: SegmentBuilder) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    """An image attachment and its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: SegmentBuilder) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    """An audio attachment and its duration in seconds."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: SegmentBuilder) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    """A document attachment and its page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: SegmentBuilder) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_KINDS = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


class SegmentBuilder:
    """Visitor that builds one segment of training text from the parts of consecutive turns."""

    def __init__(self, encoding: tiktoken.Encoding, rates: MediaTokenRates) -> None:
        self._encoding, self._rates = encoding, rates
        self._written: list[str] = []
        self._pending: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple] = []
        self._in_loss = False
        self.n_turns = self.n_chars = self.n_tokens = 0

    def add_turn(self, role: str, parts: Iterable[Part], in_loss: bool) -> None:
        """Append a turn. If ``in_loss``, add its text, excluding markers, to the loss mask."""
        self._write("<turn>", 1)
        self._write_text(role)
        self._write("<says>", 1)
        self._in_loss = in_loss
        for part in parts:
            part.accept(self)
        self._flush()
        self._write("</turn>\n", 1)
        self.n_turns += 1

    def visit_text(self, part: TextPart) -> None:
        # Buffer before escaping, because a marker could span adjacent text parts.
        self._pending.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        sides = _sanitize_amount(part.width), _sanitize_amount(part.height)
        longest_side = max(*sides, self._rates.max_image_side)
        scale = self._rates.max_image_side, longest_side * self._rates.patch_pixels
        patches = (math.ceil(side * scale[0] / scale[1]) for side in sides)
        self._attach("image", part.uri, math.prod(patches))

    def visit_audio(self, part: AudioPart) -> None:
        frames = _sanitize_amount(part.seconds) * self._rates.audio_tokens_per_second
        self._attach("audio", part.uri, math.ceil(frames))

    def visit_document(self, part: DocumentPart) -> None:
        pages = math.ceil(_sanitize_amount(part.pages))
        self._attach("document", part.uri, pages * self._rates.tokens_per_page)

    def segment(self) -> dict[str, Any]:
        """Return the current segment as a dict keyed by `SEGMENT_SCHEMA` column names."""
        return {
            "n_turns": self.n_turns,
            "text": "".join(self._written),
            "n_tokens": self.n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush()
        placeholder = f"<{kind}:{len(self._attachments) + 1}>"
        n_tokens = max(n_tokens, 1)
        self._attachments.append(
            (placeholder, kind, uri, self.n_chars, self.n_tokens, n_tokens)
        )
        self._write(placeholder, n_tokens)

    def _flush(self) -> None:
        start = self.n_chars
        self._write_text("".join(self._pending))
        self._pending.clear()
        if self._in_loss and self.n_chars > start:
            self._loss_spans.append((start, self.n_chars))

    def _write_text(self, text: str) -> None:
        escaped = escape_markers(text)
        self._write(escaped, len(self._encoding.encode_ordinary(escaped)))

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens


def format_conversations(
    turns: DataFrame,
    *,
    ranks_path: str | None = None,
    rates: MediaTokenRates = MediaTokenRates(),
    loss_roles: Iterable[str] = ("assistant",),
    block_turns: int = 1024,
    piece_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as `SEGMENT_SCHEMA` rows.

    ``parts`` is an array of structs with a ``kind`` and the fields of the matching `Part` class. If
    the column is absent, ``text`` is the only part. ``loss_spans`` holds the code point ranges of
    text from ``loss_roles``. ``n_tokens`` sums one token per marker, the BPE tokens of the text and
    the attachment tokens given by ``rates``. ``ranks_path`` is a BPE ranks file, by default in
    TOKENIZER_DIR.

    A typical conversation produces one segment. Long ones are partitioned across tasks in blocks of
    ``block_turns`` turn numbers, and a block starts a new piece at the next turn once the current
    piece reaches ``piece_chars``. Concatenating segments by ``block`` and ``piece`` gives the full
    text. Offsets and placeholder numbers are local to each segment.

    Null texts, roles and lists are treated as empty, and null parts are skipped. A part of unknown
    kind is a document if it has a ``uri`` and text otherwise. An attachment without a valid size
    counts as one token. Rows with a null ``conv_id`` form one conversation. Null turns sort last,
    ties are broken by role and content, and duplicate rows are kept.
    """
    encoding = turns.sparkSession.sparkContext.broadcast(load_encoding(ranks_path))
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))
    loss_role_set = frozenset(loss_roles)

    def build_segments(rows: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            segment_key = {"conv_id": conv_id, "block": block, "piece": 0}
            builder = SegmentBuilder(encoding.value, rates)
            for row in block_rows:
                if builder.n_chars >= piece_chars:
                    yield segment_key | builder.segment()
                    segment_key["piece"] += 1
                    builder = SegmentBuilder(encoding.value, rates)
                parts = map(_parse_part, filter(None, row["parts"] or ()))
                builder.add_turn(row["role"], parts, row["role"] in loss_role_set)
            yield segment_key | builder.segment()

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(build_segments(iter_rows(batches)), schema)

    has_parts = dict(turns.dtypes).get("parts", "").startswith("array<struct")
    text_only_parts = (
        "array(struct('text' AS kind, make_valid_utf8(string(text)) AS text))"
    )
    normalized = project(
        turns,
        conv_id="bigint(conv_id)",
        turn="bigint(turn)",
        role="coalesce(string(role), '')",
        parts="parts" if has_parts else text_only_parts,
    )
    blocks = derive(
        normalized, block=f"coalesce(turn DIV {block_turns}, {_LAST_BLOCK})"
    )
    ordered = blocks.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", asc_nulls_last("turn"), "role", "parts"
    )
    return ordered.mapInArrow(format_batches, SEGMENT_SCHEMA)


def escape_markers(text: str) -> str:
    """Escape literal markers by inserting a backslash after the opening ``<``."""
    return _MARKER_START_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape_markers` to restore the original text."""
    return _ESCAPED_MARKER_PATTERN.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a segment, with placeholders removed."""
    for role, content in _TURN_PATTERN.findall(formatted):
        yield unescape(role), "".join(
            map(unescape, _PLACEHOLDER_PATTERN.split(content))
        )


def load_encoding(ranks_path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a file with one base64 token and its rank per line."""
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], _RANKS_FILE))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield the rows of Arrow batches as dicts, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def to_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row dicts to Arrow batches of at most `_BATCH_ROWS` rows."""
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _parse_part(part: Mapping[str, Any]) -> Part:
    part_class = _KINDS.get(
        part.get("kind"), DocumentPart if part.get("uri") else TextPart
    )
    return part_class(*(part.get(field.name) for field in fields(part_class)))


def _sanitize_amount(value: float | None) -> float:
    return float(value) if value is not None and 0 < value < 1 << 31 else 0.0
