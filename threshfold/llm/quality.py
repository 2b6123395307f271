"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and of a few dozen common words. Markup,
keyword lists, all-caps text and numeric dumps do not. After basic length and repetition checks, each document's
character and word histograms are compared with language references using Jensen-Shannon distance.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import collect_records, require_columns, repartition_small_scan
from threshfold.llm.shuffles import materialize
from threshfold.llm.texts import (
    Texts,
    Words,
    offsets_to_segment_ids,
    iter_bounded_slices,
    sanitize_text,
)
from threshfold.operators.ordering import top_k_per_group

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Exceeds the number of ISO 639-3 codes, so a column with higher cardinality cannot be a language column.
MAX_LANGUAGES = 10_000
# Language tag of the reference pooled over all documents. It has character class shares only.
ANY_LANGUAGE = "*"
SYMBOLS = "#*$%&|<>"
# Stripped from both ends of a word before the common-word lookup.
WORD_PUNCTUATION = ".,;:!?\"'()«»“”„‘’¿¡"
COMMON_WORD_PATTERN = r"^[\p{L}\p{M}]{1,5}$"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_UNICODE_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
_SHARE_QUANTIZATION_LEVELS = 1000
_REFERENCE_BATCH_SIZE = 16

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. The last entry of ``word_shares`` covers all other words."""

    lang: str | None
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DivergenceLimits:
    """Distance thresholds for long documents, and the minimum lengths at which a histogram is meaningful.

    Shorter documents get more tolerance: the divergence expected from sampling noise is added to each squared limit.
    """

    char_distance: float = 0.16
    word_distance: float = 0.27
    min_chars: int = 200
    min_words: int = 80


def fit_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 1000
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all documents that pass the basic checks.

    Tags are normalized to their lowercase primary subtag, so ``EN`` and ``en-US`` become ``en``. Character shares are
    medians over documents, which makes them robust to a minority of junk. Common words are the most frequent words of
    up to five letters. Every language with at least ``min_words`` words gets a reference, and more than
    ``MAX_LANGUAGES`` of them raises an error. Untagged documents get a reference only if no language qualifies.

    The last reference is the pooled ``ANY_LANGUAGE`` one. A tag whose median character distribution is far from it is
    treated as junk rather than a language, and gets no reference regardless of its volume.
    """
    require_columns(docs, ["text", "lang"])
    texts = repartition_small_scan(docs).select(
        sanitize_text().alias("text"), _normalize_language_tag().alias("lang")
    )
    partial_counts = texts.mapInArrow(
        _count_batch_stats, "lang string, kind string, item string, level long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "kind", "item", "level").agg(
            F.sum("n").alias("n")
        ),
        "language-counts",
    )
    lang_sizes = counts.filter(
        (F.col("kind") == "total") & (F.col("n") >= min_words)
    ).orderBy(F.desc("n"), "lang")
    totals = {
        row["lang"]: row["n"] for row in collect_records(lang_sizes, MAX_LANGUAGES)
    }
    totals = {lang: n for lang, n in totals.items() if lang is not None} or totals
    has_enough_words = (
        F.col("lang").isNull() if None in totals else F.col("lang").isin(list(totals))
    )
    counts = counts.filter(has_enough_words | (F.col("lang") == ANY_LANGUAGE))

    top_words = top_k_per_group(
        counts.filter("kind = 'word'"),
        ["lang"],
        [F.desc("n"), "item"],
        common_words,
        "rank",
    )
    class_window = Window.partitionBy("lang", "item")
    is_upper_half = 2 * F.sum("n").over(class_window.orderBy("level")) >= F.sum(
        "n"
    ).over(class_window)
    levels = (
        counts.filter("kind = 'class'")
        .withColumn("is_upper_half", is_upper_half)
        .filter("is_upper_half")
    )
    medians = {
        (lang, name): level
        for lang, name, level in levels.groupBy("lang", "item").min("level").collect()
    }
    shares_by_lang = defaultdict(dict)
    for row in sorted(top_words.collect(), key=lambda row: row.rank):
        shares_by_lang[row.lang][row.item] = row.n / totals[row.lang]

    def build_reference(lang: str | None) -> LanguageReference:
        class_medians = np.array([medians[lang, name] for name in CHARACTER_CLASSES])
        shares = shares_by_lang[lang]
        word_shares = [*shares.values(), max(0.0, 1 - sum(shares.values()))]
        return LanguageReference(
            lang, _normalize_counts(class_medians).tolist(), list(shares), word_shares
        )

    if not medians:
        return []
    candidates = [build_reference(lang) for lang in [*totals, ANY_LANGUAGE]]
    distances = _cross_script_distance(
        np.array([ref.class_shares for ref in candidates]), candidates[-1]
    )
    return [
        ref
        for ref, distance in zip(candidates, distances)
        if distance <= DivergenceLimits.char_distance
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add a ``quality`` struct column with schema ``QUALITY_SCHEMA``, without shuffling the documents.

    ``base_failed`` flags documents with fewer than 50 words, or with over half of their words in repeated trigrams.
    Other documents are compared with the nearest of ``references`` (fitted on ``docs`` by default), so a wrong or null
    ``lang`` is tolerated. If the tagged language has no reference, characters are compared with ``ANY_LANGUAGE``, and
    the word distance is reported but not enforced, since that language's word distribution is unknown. ``reason`` is
    ``too_short``, ``repetitive``, ``characters``, ``words``, or null if the document is kept.

    Null text is treated as empty and is too short. Texts are never truncated. Rows are evaluated independently, so
    duplicate rows get the same result; ties between references go to the first. Empty input produces empty output.
    Other columns pass through, and an existing ``quality`` column is replaced.
    """
    require_columns(docs, ["text", "lang"])
    references = fit_references(docs) if references is None else references

    @F.arrow_udf(QUALITY_SCHEMA)
    def quality_udf(text: pa.Array, lang: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(Texts.of(text).offsets)
        return pa.concat_arrays(
            [
                _evaluate_quality_batch(text[chunk], lang[chunk], references, limits)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return repartition_small_scan(docs).withColumn(
        "quality",
        quality_udf.asNondeterministic()(sanitize_text(), _normalize_language_tag()),
    )


def drop_low_quality(
    docs: DataFrame, references: Sequence[LanguageReference] | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with exactly the input columns."""
    wrapped = docs.select("text", "lang", F.struct("*").alias("row"))
    return evaluate_quality(wrapped, references).filter("quality.kept").select("row.*")


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row's histogram and the ``reference`` distribution."""
    observed = _normalize_counts(counts)
    reference = np.asarray(reference)
    divergence = (
        _entropy((observed + reference) / 2)
        - (_entropy(observed) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_language_tag() -> Column:
    """Return the lowercase primary subtag of ``lang``, or null if it is empty or ``und`` (undetermined)."""
    code = F.lower(F.regexp_extract(F.col("lang").cast("string"), r"[\p{L}\p{N}]+", 0))
    return F.when(~code.isin("", "und"), code)


def _cross_script_distance(
    class_counts: np.ndarray, reference: LanguageReference
) -> np.ndarray:
    """Return the character distance, merging letters and spaces into one class between cased and caseless scripts."""
    stacked = np.vstack([class_counts, reference.class_shares])
    lower, upper, caseless, _ = script_indices = [
        *map(CHARACTER_CLASSES.index, ("lower", "upper", "caseless", "space"))
    ]
    merged = np.column_stack(
        [
            stacked[:, script_indices].sum(axis=1),
            np.delete(stacked, script_indices, axis=1),
        ]
    )
    is_caseless = stacked[:, caseless] > stacked[:, lower] + stacked[:, upper]
    distances = (
        jensen_shannon_distance(shares[:-1], shares[-1]) for shares in (stacked, merged)
    )
    return np.where(is_caseless[:-1] == is_caseless[-1], *distances)


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


class _TextStats:
    """Statistics for a batch of texts, used by both reference fitting and quality evaluation."""

    def __init__(self, column: pa.Array) -> None:
        texts = Texts.of(column)
        self.words = Words.of(texts)
        self.word_owners, self.n_words = offsets_to_segment_ids(
            self.words.offsets
        ), np.diff(self.words.offsets)
        self.classes = _count_character_classes(texts)
        self.n_repeat_words = self._count_repeat_words()
        self.is_repetitive = (
            100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words
        )
        self.base_failed = (self.n_words < MIN_WORDS) | self.is_repetitive
        self.bare_words = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary.cast(pa.string()), WORD_PUNCTUATION)
        )

    def _count_repeat_words(self) -> np.ndarray:
        word_ids = self.words.ids
        text_ids = self.word_owners
        vocab_size = len(self.words.vocabulary)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        bigrams = _dictionary_encode(
            (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
            + word_ids[starts + 1]
        )
        trigrams = _dictionary_encode(bigrams * vocab_size + word_ids[starts + 2])
        repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
        is_repeated = np.zeros(len(word_ids), bool)
        is_repeated[repeat_starts[:, None] + np.arange(3)] = True
        return np.bincount(text_ids[is_repeated], minlength=len(self.n_words))

    def word_counts(self, common_words: Sequence[str]) -> np.ndarray:
        """Count the occurrences of each of ``common_words`` in each text."""
        n_bins = len(common_words) + 1
        bins = (
            pc.index_in(self.bare_words, pa.array(common_words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            self.word_owners * n_bins + bins[self.words.ids],
            minlength=len(self.n_words) * n_bins,
        )
        return counts.reshape(-1, n_bins)[:, :-1]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _get_character_class_index(character: str) -> int:
    category = unicodedata.category(character)
    name = _UNICODE_CATEGORY_TO_CLASS.get(category) or _UNICODE_CATEGORY_TO_CLASS.get(
        category[0], "other"
    )
    name = (
        "symbol"
        if character in SYMBOLS
        else "space" if character in " \t\n\v\f\r" else name
    )
    return CHARACTER_CLASSES.index(name)


def _count_character_classes(texts: Texts) -> np.ndarray:
    """Count each text's code points per class by UTF-8 lead byte; continuation bytes go to a discarded extra bin."""
    n_bins = len(CHARACTER_CLASSES) + 1
    classes = np.array(
        [*map(_get_character_class_index, map(chr, range(128))), *[n_bins - 1] * 128],
        np.uint8,
    )[texts.data]
    lead_offsets = np.flatnonzero(texts.data >= 0xC0)
    non_ascii = np.frombuffer(
        texts.data[texts.data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points, inverse = np.unique(non_ascii, return_inverse=True)
    classes[lead_offsets] = np.array(
        [_get_character_class_index(chr(cp)) for cp in code_points], np.uint8
    )[inverse]
    counts = np.bincount(
        offsets_to_segment_ids(texts.offsets) * n_bins + classes,
        minlength=len(texts) * n_bins,
    )
    return counts.reshape(-1, n_bins)[:, :-1]


def _count_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per batch and language: total words, each short word, and documents per class and share."""
    for batch in batches:
        partial_counts = []
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(
                pc.is_in(batch["lang"], pa.array([lang], pa.string()))
            )
            for chunk in iter_bounded_slices(Texts.of(texts).offsets):
                partial_counts += _count_language_stats(lang, _TextStats(texts[chunk]))
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "kind", "item", "level"], use_threads=False
        )
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _count_language_stats(lang: str | None, stats: _TextStats) -> Iterator[pa.Table]:
    def build_table(
        kind: str,
        items: Sequence[str],
        n: np.ndarray,
        levels: np.ndarray | int = 0,
        lang_tag: str | None = lang,
    ) -> pa.Table:
        labels = {"lang": lang_tag, "kind": kind}
        columns = {
            name: pa.repeat(pa.scalar(value, pa.string()), len(n))
            for name, value in labels.items()
        }
        return pa.table(
            columns
            | {"item": pa.array(items, pa.string()), "level": levels + 0 * n, "n": n}
        )

    passed = ~stats.base_failed
    yield build_table("total", [""], stats.n_words[passed].sum(keepdims=True))
    counts = np.bincount(
        stats.words.ids[passed[stats.word_owners]], minlength=len(stats.bare_words)
    )
    is_short = pc.match_substring_regex(stats.bare_words, COMMON_WORD_PATTERN).to_numpy(
        False
    ) & (counts > 0)
    yield build_table("word", stats.bare_words.filter(is_short), counts[is_short])
    levels = (
        np.rint(_normalize_counts(stats.classes[passed]) * _SHARE_QUANTIZATION_LEVELS)
        .astype(np.int64)
        .ravel()
    )
    for lang_tag in (lang, ANY_LANGUAGE):
        yield build_table(
            "class",
            CHARACTER_CLASSES * int(passed.sum()),
            np.ones_like(levels),
            levels,
            lang_tag,
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_nearest_reference(
    stats: _TextStats, references: Sequence[LanguageReference]
) -> tuple[np.ndarray, ...]:
    """Return the index of each text's nearest reference, and the character and word distances to it."""
    nearest = np.zeros(len(stats.n_words), np.int64)
    min_distances = np.full((2, len(stats.n_words)), np.inf)
    for start in range(0, len(references), _REFERENCE_BATCH_SIZE):
        batch = references[start : start + _REFERENCE_BATCH_SIZE]
        for index, distances in enumerate(
            _iter_reference_distances(stats, batch), start
        ):
            is_nearer = distances.sum(axis=0) < min_distances.sum(axis=0)
            nearest[is_nearer], min_distances[:, is_nearer] = (
                index,
                distances[:, is_nearer],
            )
    return nearest, *min_distances


def _iter_reference_distances(
    stats: _TextStats, references: Sequence[LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield every text's character and word distances to each reference. Words are counted once for all references."""
    word_to_index = {
        word: i
        for i, word in enumerate(
            dict.fromkeys(w for r in references for w in r.common_words)
        )
    }
    counts = stats.word_counts(list(word_to_index))
    for reference in references:
        common_counts = counts[
            :, [word_to_index[word] for word in reference.common_words]
        ]
        word_histograms = np.column_stack(
            [common_counts, stats.n_words - common_counts.sum(axis=1)]
        )
        char_distance = jensen_shannon_distance(stats.classes, reference.class_shares)
        yield np.stack(
            [
                char_distance,
                jensen_shannon_distance(word_histograms, reference.word_shares),
            ]
        )


def _exceeds_divergence_limit(
    distance: np.ndarray,
    limit: float,
    n_bins: np.ndarray | int,
    n: np.ndarray,
    min_n: int,
) -> np.ndarray:
    sampling_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(n, 1))
    return (n >= min_n) & (distance**2 > limit**2 + sampling_divergence)


def _evaluate_quality_batch(
    text: pa.Array,
    lang: pa.Array,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits,
) -> pa.StructArray:
    stats = _TextStats(text)
    n_words = stats.n_words
    n_chars = stats.classes.sum(axis=1)
    failures = {"too_short": n_words < MIN_WORDS, "repetitive": stats.is_repetitive}
    reference_lang = pa.nulls(len(text), pa.string())
    distances = [pa.nulls(len(text), pa.float64())] * 2
    if references:
        pooled_refs = [
            reference for reference in references if reference.lang == ANY_LANGUAGE
        ]
        lang_refs = [
            reference for reference in references if reference.lang != ANY_LANGUAGE
        ] or pooled_refs
        nearest, char_distance, word_distance = _find_nearest_reference(
            stats, lang_refs
        )
        known_langs = pa.array([reference.lang for reference in lang_refs], pa.string())
        is_known = pc.or_(lang.is_null(), pc.is_in(lang, known_langs)).to_numpy(False)
        if pooled_refs:
            char_distance = np.where(
                is_known,
                char_distance,
                _cross_script_distance(stats.classes, pooled_refs[0]),
            )
        n_word_bins = np.array([len(reference.word_shares) for reference in lang_refs])[
            nearest
        ]
        is_char_outlier = _exceeds_divergence_limit(
            char_distance,
            limits.char_distance,
            len(CHARACTER_CLASSES),
            n_chars,
            limits.min_chars,
        )
        is_word_outlier = _exceeds_divergence_limit(
            word_distance, limits.word_distance, n_word_bins, n_words, limits.min_words
        )
        failures |= {"characters": is_char_outlier, "words": is_known & is_word_outlier}
        reference_lang = known_langs.take(pa.array(nearest, mask=n_words == 0))
        distances = [
            pa.array(distance, mask=n_words == 0)
            for distance in (char_distance, word_distance)
        ]
    reason = np.select(list(failures.values()), list(failures), "")
    fields = {
        "n_words": n_words,
        "word_chars": n_chars - stats.classes[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": stats.classes[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": list(
            map(_count_duplicate_lines, text.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": stats.base_failed,
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "reference_lang": reference_lang,
        "char_distance": distances[0],
        "word_distance": distances[1],
    }
    return pa.record_batch(fields).to_struct_array()
