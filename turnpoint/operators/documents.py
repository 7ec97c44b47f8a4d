"""Parse JSON payloads that may be truncated or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.functions.literals import literal
from turnpoint.operators.frames import derive_once


def parse_payload(df: DataFrame, document_schema: str) -> DataFrame:
    """Parse ``payload`` into a ``document`` column, which is null unless it is complete JSON.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing
    content. To detect both, the payload is wrapped in an envelope ending with its checksum
    (``seal``), which the payload cannot forge. The payload is exactly one JSON value if the parsed
    checksum matches and the envelope has no extra keys.
    """
    envelope_schema = literal(f"document {document_schema}, seal BIGINT")
    envelope_json = (
        """concat('{"document":', payload, ',"seal":', xxhash64(payload), '}')"""
    )
    parse_expr = f"from_json({envelope_json}, {envelope_schema}, map('allowSingleQuotes', 'false'))"
    parsed_df = derive_once(
        df, envelope=parse_expr, n_keys=f"size(json_object_keys({envelope_json}))"
    )
    document_expr = (
        "IF(envelope.seal = xxhash64(payload) AND n_keys = 2, envelope.document, NULL)"
    )
    return derive_once(parsed_df, document=document_expr).drop("envelope", "n_keys")
