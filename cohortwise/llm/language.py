"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
side by side, one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of all languages that
contain it. Counting each language's hits over a text and correcting for its filter's false positive rate gives the
language's coverage: the fraction of the text's n-grams that it matches.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm import ragged, workers
from cohortwise.llm.pretokens import members_of
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.staging import stage

UNDETERMINED = "und"
# The filters take one megabyte per eight languages, so this bounds the broadcast size.
MAX_LANGUAGES = 1024

_SLOT_BITS = 20
_PROBES = 3
# A text can switch languages, so known-language coverage is scored in passages of at least this size.
_PASSAGE_BYTES = 256
# A single name or number can dominate a short text. Below this many n-grams, the score threshold scales down
# linearly to this fraction of its value.
_SHORT_TEXT_NGRAMS, _SHORT_TEXT_BAR = 400, 0.4


class NgramHasher:
    """Hashes character n-grams after lowercasing and collapsing each run of word separators to one space."""

    def __init__(self, orders: Sequence[int]):
        self._orders = tuple(orders)
        self._is_letter = members_of(r"\p{L}")
        self._in_word = self._is_letter | members_of(r"\p{M}")

    def ngrams(self, texts: pa.Array) -> Iterator[ragged.Ragged]:
        """Yield the n-gram hashes of all orders in bounded-size blocks. Texts without letters have no n-grams."""
        space = pa.scalar(" ", texts.type)
        empty_string = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, empty_string
        )
        characters, offsets = ragged.code_points(padded)
        in_word = self._in_word[characters]
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[offsets[:-1]] = True
        keep_mask &= np.repeat(
            np.logical_or.reduceat(self._is_letter[characters], offsets[:-1]),
            np.diff(offsets),
        )
        normalized = np.where(in_word, characters, ord(" "))[
            keep_mask
        ], ragged.lengths_to_offsets(ragged.segment_sums(keep_mask, offsets))
        for order in self._orders:
            yield from ragged.iter_window_hash_blocks(*normalized, order)


def _bloom_filter_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        (ngrams.view(np.int64) >> probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)
        for probe in range(_PROBES)
    ]


def _split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into passages on UTF-8 character boundaries. Return the passages and each text's offsets into them."""
    content, byte_offsets = ragged.from_binary(texts)
    offsets = ragged.lengths_to_offsets(
        np.maximum(np.diff(byte_offsets) // _PASSAGE_BYTES, 1)
    )
    starts = (
        byte_offsets[ragged.segment_ids(offsets)]
        + ragged.segment_positions(offsets) * _PASSAGE_BYTES
    )
    is_continuation_byte = np.append(content >> 6 == 0b10, False)
    while (is_mid_character := is_continuation_byte[starts]).any():
        starts += is_mid_character
    return (
        ragged.to_binary(content, np.append(starts, len(content))).cast(pa.string()),
        offsets,
    )


class LanguageFilters:
    """Fitted language identification model. ``languages`` is sorted by amount of training text, descending."""

    def __init__(
        self, hasher: NgramHasher, languages: Sequence[str], filters: Sequence[bytes]
    ):
        self.languages = list(languages)
        self._reader = hasher
        # Bit j of a byte in plane p belongs to language 8p + j.
        self._planes = np.zeros((len(languages) // 8 + 1, 2**_SLOT_BITS), np.uint8)
        self.false_positive_rates = np.zeros(len(languages))
        for lang_index, packed in enumerate(filters):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            self._planes[lang_index // 8] |= bits << lang_index % 8
            self.false_positive_rates[lang_index] = bits.mean() ** _PROBES

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        coverage, n_ngrams = self._explain(texts)

        # The last column represents 'undetermined'; argmax selects it only if the model has no languages.
        scores = np.pad(coverage, [(0, 0), (0, 1)])
        best_indices = np.where(
            n_ngrams > 0, scores.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    def recognize(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_ngrams`` and ``score``: its coverage using the best language for each passage."""
        passages, offsets = _split_passages(texts)
        coverage, weights = self._explain(passages)
        n_ngrams = ragged.segment_sums(weights, offsets)
        scores = ragged.segment_sums(
            coverage.max(axis=1, initial=0) * weights, offsets, np.float64
        ) / np.maximum(n_ngrams, 1)
        return pa.StructArray.from_arrays(
            [pa.array(n_ngrams), pa.array(scores)], ["n_ngrams", "score"]
        )

    def _explain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram coverage per text and language, and the n-gram count per text."""
        n_ngrams = hits = 0
        for ngrams, offsets in self._reader.ngrams(texts):
            n_ngrams = n_ngrams + np.diff(offsets)
            hits = hits + self._popcounts(ngrams, offsets)
        hit_rates = hits / np.maximum(n_ngrams, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1), n_ngrams

    def _popcounts(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, count the n-grams whose bitmask has that language's bit set."""
        slots = _bloom_filter_slots(ngrams)
        n_texts = len(offsets) - 1
        bin_offsets = ragged.segment_ids(offsets) * 256
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        counts = []
        for plane in self._planes:
            masks = np.bitwise_and.reduce([plane[probe_slots] for probe_slots in slots])
            counts.append(
                np.bincount(bin_offsets + masks, minlength=n_texts * 256).reshape(
                    -1, 256
                )
                @ mask_bits
            )
        return np.hstack(counts)[:, : len(self.languages)]


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_share: float = 4e-6,
    max_share_ratio: float = 4.0,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter if it makes up at least ``min_share`` of that language's n-grams, which
    bounds a filter to ``1 / min_share`` entries, and if its share in no other language is over ``max_share_ratio`` times
    as high, which excludes foreign quotations and boilerplate. Rows without letters contribute nothing, and duplicate
    rows are counted each time.
    """
    spark = docs.sparkSession
    hasher = NgramHasher(orders)
    counts = stage(
        _count_ngrams(docs.filter(F.col("lang").isNotNull()), hasher), "language-ngrams"
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    languages = totals.take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column 'lang' has more than {MAX_LANGUAGES} different values"
        )

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(2**_SLOT_BITS, bool)
        bits[np.concatenate(_bloom_filter_slots(group["ngram"].to_numpy()))] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = dict(
        counts.join(
            F.broadcast(
                create_local_dataframe(
                    spark, languages, {"lang": "string", "total": "bigint"}
                )
            ),
            "lang",
        )
        .withColumn("share", F.col("n") / F.col("total"))
        .withColumn("top_share", F.max("share").over(Window.partitionBy("ngram")))
        .filter(
            (F.col("share") >= min_share)
            & (F.col("share") * max_share_ratio >= F.col("top_share"))
        )
        .select("lang", "ngram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    names = [row.lang for row in languages]
    empty_filter = bytes(2**_SLOT_BITS // 8)
    return LanguageFilters(
        hasher, names, [filters.get(name, empty_filter) for name in names]
    )


def _count_ngrams(docs: DataFrame, hasher: NgramHasher) -> DataFrame:
    broadcast_hasher = workers.share(docs.sparkSession, hasher)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                per_slice = (
                    broadcast_hasher.value.ngrams(texts[text_slice])
                    for text_slice in workers.iter_slices(texts)
                )
                hashes = pa.chunked_array(
                    ngrams.view(np.int64)
                    for blocks in per_slice
                    for ngrams, _ in blocks
                )
                ngrams, n = hashes.value_counts().flatten()
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(n)), "ngram": ngrams, "n": n}
                )

    lang = F.col("lang").cast("string")
    output_schema = "lang string, ngram bigint, n bigint"
    partial_counts = workers.map_text_partitions(
        docs, count_partition, output_schema, lang, budget=4 * workers.SLICE_BYTES
    )
    return partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's n-gram coverage of the full text.

    Reads only ``text`` and does not shuffle. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties, such as for an unknown script, go to the language with the most training
    text. All rows are preserved, including duplicates and null ids, and existing ``lang_pred`` or ``score`` columns
    are overwritten.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text has a known-language coverage of at least ``min_score``.

    A known language covers nearly all n-grams of its own texts, and by chance up to about a third for other languages
    in the same script. Each passage is scored with its own best language, so texts that mix known languages are kept.
    The threshold is lower for texts under about 200 letters. Null texts and texts without letters are dropped.
    """
    output_schema = "n_ngrams bigint, score double"
    result = workers.apply_model(
        docs.sparkSession, filters.recognize, workers.sanitized_text(), output_schema
    )
    length_ratio = F.least(result["n_ngrams"] / _SHORT_TEXT_NGRAMS, F.lit(1.0))
    threshold = min_score * (_SHORT_TEXT_BAR + (1 - _SHORT_TEXT_BAR) * length_ratio)
    return docs.filter(
        F.lit(bool(filters.languages))
        & (result["n_ngrams"] > 0)
        & (result["score"] >= threshold)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    output_schema = "lang_pred string, score double"
    return workers.apply_model(
        docs.sparkSession, filters.identify, workers.sanitized_text(), output_schema
    )
