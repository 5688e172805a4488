"""Personal data (PII) detection and masking in a single pass with no shuffle.

Regular expressions find candidate spans, checksums and range checks validate them, and context
words adjust their scores. Low-confidence patterns, such as a bare date, are reported only near a
context word like "born".
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tidemart.llm.batches import whole_text, with_arrow_column
from tidemart.llm.recognizers import RECOGNIZERS, Recognizer

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.25
NEGATIVE_CONTEXT_PENALTY = 0.2

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_WORD_PATTERN = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a `spans` column listing the PII found in each row's full `text`.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `score`. Spans
    are sorted by start, then by recognizer order. Each kind uses the leftmost non-overlapping
    matches; a match that fails validation is dropped without retrying its substrings.
    Null and empty texts have no spans. All rows are preserved.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        return _find_spans(texts, recognizers, min_score)

    return with_arrow_column(
        docs, "spans", _SPANS_SCHEMA, scan_batch, whole_text("text")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Masking a span can make an adjacent number detectable,
    so masked texts are rescanned until no spans remain. Texts without spans (including nulls) and
    all other columns are preserved.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        masked, pending_rows = texts.to_pylist(), range(len(texts))
        while pending_rows:
            spans_by_row = dict(
                zip(pending_rows, _find_spans(texts, recognizers, min_score))
            )
            pending_rows = [row for row in pending_rows if spans_by_row[row]]
            for row in pending_rows:
                masked[row] = _mask_spans(masked[row], spans_by_row[row])
            texts = pa.array([masked[row] for row in pending_rows], pa.string())
        return masked

    return with_arrow_column(
        docs, "text", "string", mask_batch, make_valid_utf8("text")
    )


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    recognizers_by_row: dict[int, list[Recognizer]] = {}
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            recognizers_by_row.setdefault(row, []).append(recognizer)
    return [
        (
            _find_spans_in_text(texts[row].as_py(), recognizers_by_row[row], min_score)
            if row in recognizers_by_row
            else []
        )
        for row in range(len(texts))
    ]


def _find_spans_in_text(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, coverage_mask = [], bytearray(len(text))
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, text):
            start, end = match.span()
            is_redundant = recognizer.supplementary and all(coverage_mask[start:end])
            if is_redundant or not recognizer.confirm(match.group()):
                continue
            score = _score_span(recognizer, text, start, end)
            if score >= min_score:
                spans.append(Span(recognizer.kind, start, end, score))
                coverage_mask[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    context_words = set(
        _WORD_PATTERN.findall(
            f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    score = recognizer.score
    if not context_words.isdisjoint(recognizer.cues.split()):
        score += CONTEXT_BOOST
    if not context_words.isdisjoint(recognizer.counter_cues.split()):
        score -= NEGATIVE_CONTEXT_PENALTY
    return round(min(max(score, 0.0), 1.0), 6)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
