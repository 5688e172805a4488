"""Toxicity labeling functions: seed word lists, learned word lists and regex patterns.

Each term in a word list is either a whole word or a stem followed by `*`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log,
)

from tidemart.llm.batches import Columns, map_batches
from tidemart.llm.words import ALPHANUMERIC, Words, rolling_hashes
from tidemart.sources.workspace import materialize

# Common abusive terms in English, German, French and Spanish.
WORD_LISTS = {
    "insults": "idiot* moron* imbecile imbeciles cretin cretins dumbass jackass loser losers jerk "
    "dummkopf trottel crétin imbécile abruti imbécil gilipollas",
    "contempt": "stupid dumb pathetic worthless disgusting despicable brainless "
    "dumm erbärmlich widerlich stupide minable estúpido asqueroso",
    "dehumanising": "scum* trash vermin filth subhuman abschaum ungeziefer ordure racaille escoria",
    "profanity": "fuck* shit bullshit bitch* bastard* asshole* scheiß* arschloch "
    "merde putain connard* salope mierda puta cabrón",
}

# RE2 patterns.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?"
    r"(?:idiot|fool|clown|liar|pig|freak|joke|disgrace)s?\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:i|we)(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!]t|b[*#@!]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!{2}",
}

# Minimum precision (the fraction of occurrences that are toxic) for each tier of learned terms.
PRECISIONS = {"sure": 0.95, "likely": 0.8, "possible": 0.5}
MAX_LEARNED_TERMS = 20_000

_STEM_LENGTHS = range(3, 9)
_TYPOGRAPHIC_CHARS = "«»‹›‘’‚“”„–—…¡¿·\N{NO-BREAK SPACE}"
# A word list votes toxic when it has at least one hit per this many words.
_WORDS_PER_HIT = 1000
# Minimum log-likelihood ratio for a learned term. About one in a million reaches it by chance.
_MIN_EVIDENCE = 11.0


@dataclass(frozen=True)
class LabelingFunctions:
    """Named labeling functions: word lists, patterns, then one requiring any two listed words."""

    word_lists: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.word_lists, *self.patterns, "several_listed_words"]

    def hits(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Count hits per text and labeling function: matched words, or 1 for a regex match."""
        vocabulary, codes = _normalize_words(words)
        list_masks = self._lists_holding(vocabulary)[codes]
        match_indices = np.flatnonzero(list_masks)
        rows = np.searchsorted(words.bounds, match_indices, "right") - 1
        match_masks = list_masks[match_indices]
        rows_by_list = [
            rows[match_masks >> bit & 1 == 1] for bit in range(len(self.word_lists))
        ]
        return np.column_stack(
            [
                *(
                    np.bincount(list_rows, minlength=len(texts))
                    for list_rows in rows_by_list
                ),
                *(
                    pc.match_substring_regex(texts, pattern)
                    for pattern in self.patterns.values()
                ),
                np.maximum(np.bincount(rows, minlength=len(texts)) - 1, 0),
            ]
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of which labeling functions flag each text as toxic."""
        words = Words.of(texts, ALPHANUMERIC)
        is_pattern = np.array([name in self.patterns for name in self.names])
        min_hits = np.where(
            is_pattern, 1, 1 + words.counts()[:, None] // _WORDS_PER_HIT
        )
        return self.hits(texts, words) >= min_hits

    def _lists_holding(self, words: pa.Array) -> np.ndarray:
        """Return a bitmask per word of the lists that contain the word or one of its stems."""
        masks_by_length: dict[int | None, dict[str, int]] = {}
        for bit, terms in enumerate(self.word_lists.values()):
            for term in terms:
                stem = term.removesuffix("*")
                term_masks = masks_by_length.setdefault(
                    len(stem) if stem != term else None, {}
                )
                term_masks[stem] = term_masks.get(stem, 0) | 1 << bit
        list_masks = np.zeros(len(words), np.int64)
        for length, term_masks in masks_by_length.items():
            prefixes = (
                words if length is None else pc.utf8_slice_codeunits(words, 0, length)
            )
            indices = pc.index_in(prefixes, pa.array(list(term_masks))).fill_null(
                len(term_masks)
            )
            list_masks |= np.array([*term_masks.values(), 0])[indices.to_numpy()]
        return list_masks


def learn_word_lists(labeled_docs: DataFrame) -> dict[str, list[str]]:
    """Learn the words and stems that predict `toxic`, grouped by term type and precision tier.

    Toxic occurrences are deduplicated by their pair of neighboring words, so heavy duplication of
    a toxic text, or of one of its lines, does not inflate the counts of its harmless words.
    """
    occurrences = map_batches(
        labeled_docs, _extract_word_occurrences, "word string, context long, clean long"
    )
    word_counts = occurrences.groupBy("word").agg(
        count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    word_counts = materialize(word_counts, "word-uses")
    (base_rate,) = word_counts.agg(
        (F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("clean") + 2)
    ).first()

    stem_template = "if(length(word) >= {0}, left(word, {0}) || '*', NULL)"
    stems = [expr(stem_template.format(length)) for length in _STEM_LENGTHS]
    toxic, clean = F.sum("toxic"), F.sum("clean")
    precision = toxic / (toxic + clean + 1)
    base_rate = lit(base_rate).cast("double")
    log_likelihood_ratio = toxic * log(precision / base_rate) + clean * log(
        (1 - precision) / (1 - base_rate)
    )
    terms = (
        word_counts.withColumn("term", explode(array_compact(array("word", *stems))))
        .groupBy("term")
        .agg(
            precision.alias("share"),
            log_likelihood_ratio.alias("evidence"),
            toxic.alias("uses"),
        )
        .filter((col("share") >= min(PRECISIONS.values())) & (col("share") > base_rate))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .take(MAX_LEARNED_TERMS)
    )
    learned_lists: dict[str, list[str]] = {}
    for row in _drop_overbroad_stems(terms):
        tier = next(
            name
            for name, min_precision in PRECISIONS.items()
            if row.share >= min_precision
        )
        term_type = "stems" if row.term.endswith("*") else "words"
        learned_lists.setdefault(f"{tier}_{term_type}", []).append(row.term)
    return learned_lists


def _drop_overbroad_stems(terms: list[Row]) -> list[Row]:
    """Drop stems (e.g. `wor*`) whose toxic occurrences nearly all come from one longer term."""
    max_child_counts: dict[str, int] = {}
    for row in terms:
        term = row.term.removesuffix("*")
        for stem in {f"{term[:length]}*" for length in _STEM_LENGTHS} - {row.term}:
            max_child_counts[stem] = max(max_child_counts.get(stem, 0), row.uses)
    return [row for row in terms if max_child_counts.get(row.term, 0) < 0.9 * row.uses]


def _extract_word_occurrences(batch: pa.RecordBatch) -> Columns:
    """Emit a context hash per word occurrence in toxic texts, and word counts for clean texts."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    vocabulary, codes = _normalize_words(words)
    is_toxic = batch["toxic"].to_numpy()[words.texts()] == 1
    contexts = rolling_hashes(np.pad(words.hashes(), 1), 3).view(np.int64)[is_toxic]
    clean_counts = np.bincount(codes[~is_toxic], minlength=len(vocabulary))
    return {
        "word": pa.concat_arrays([vocabulary, vocabulary.take(codes[is_toxic])]),
        "context": pa.concat_arrays(
            [pa.nulls(len(vocabulary), pa.int64()), pa.array(contexts)]
        ),
        "clean": np.concatenate([clean_counts, np.zeros_like(contexts)]),
    }


def _normalize_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, punctuation-trimmed vocabulary and each word's index into it."""
    encoded = words.strings().dictionary_encode()
    vocabulary = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _TYPOGRAPHIC_CHARS)
    return vocabulary, encoded.indices.to_numpy()
