"""Detection, masking and reporting of text spans. Offsets are in code points, with an exclusive end."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.texts import map_texts


class Span(NamedTuple):
    """A match of type ``kind`` at ``text[start:end]``."""

    kind: str
    start: int
    end: int


SpanDetector = Callable[[str], list[Span]]
"""A callable that returns the spans in a text, sorted by start offset."""


def detect_spans(text_col: Column | str, detector: SpanDetector) -> Column:
    """Return an array column of the ``(kind, start, end)`` spans that ``detector`` finds in each text."""
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array([detector(text) for text in texts.to_pylist()], arrow_type)

    return map_texts(
        text_col, detect_batch, "array<struct<kind: string, start: long, end: long>>"
    )


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``<KIND>`` placeholder. Overlapping spans share the first span's placeholder."""
    parts, last_end = [], 0
    for kind, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"<{kind.upper()}>"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def mask_text(text_col: str, detector: SpanDetector) -> Column:
    """Mask the detected spans in a text column. Nulls and texts without matches are unchanged.

    Masking one span can expose an adjacent match that was part of a run too long to match, so modified texts
    are rescanned until they stop changing.
    """

    def mask_until_stable(original: str) -> str | None:
        current = original
        while (masked := mask(current, detector(current))) != current:
            current = masked
        return None if current is original else current

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [mask_until_stable(original) for original in texts.to_pylist()], pa.string()
        )

    return F.coalesce(map_texts(text_col, mask_batch, "string"), F.col(text_col))


def build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each ``(doc_id, spans)`` row: counts per base kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
