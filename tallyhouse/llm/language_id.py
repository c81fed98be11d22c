"""Language identification that assigns each text the language whose compression model gives the shortest encoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.joins import Lookup
from tallyhouse.llm.corpus import map_texts, unpack_doc_struct, as_doc_struct
from tallyhouse.llm.hashing import sliding_uint64
from tallyhouse.llm.ppm import Level, code_lengths, build_context_tree, suffix_mask
from tallyhouse.llm.texts import iter_text_chunks, split_words

UNDETERMINED = "und"
ORDER = 3
TRAINING_BYTES = 16 << 20
MIN_SCORE = 0.65

# An encoding 1.5 times the size of the text means that even the best model emits PPM escapes for most bytes.
MAX_BITS_PER_BYTE = 12.0

# The model is collected to the driver and broadcast, so fitting fails above this many distinct n-grams.
MAX_GRAMS = 4_000_000

# Digits, punctuation and whitespace reflect a page's source more than its language, so treat them as word separators.
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_LETTER = r"\p{L}"
_SPACES = np.frombuffer(b" " * 8, np.uint64)[0]

_MAX_CACHED_CODE_LENGTHS = 1 << 23
_PREDICTION_FIELDS = ("lang_pred", "score", "bits_per_byte")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one context tree per language, sorted by name, using contexts of up to ``order`` bytes."""

    trees: dict[str, list[Level]]
    order: int

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        order: int = ORDER,
        training_bytes: int = TRAINING_BYTES,
    ) -> "LanguageIdentifier":
        """Train on deduplicated ``text`` and ``lang`` pairs, skipping rows with no label or no letters.

        The ``training_bytes`` budget is split equally across languages. A language that exceeds its budget is
        downsampled to about that size by hash-based sampling of whole texts.
        """
        if not 0 <= order <= 6:
            raise ParameterError(f"a context has 0 to 6 bytes, got {order}")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in pc.unique(batch["lang"]):
                    for texts in iter_text_chunks(
                        [batch["text"].filter(pc.equal(batch["lang"], lang))]
                    ):
                        ngrams, counts = np.unique(
                            _extract_ngrams(texts, order)[0].view(np.int64),
                            return_counts=True,
                        )
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

        partial_counts = _sample_training_data(
            labelled_docs, training_bytes
        ).mapInArrow(count_ngrams, "lang string, gram long, n long")
        totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ngram_counts, metrics = checkpoint_with_metrics(totals, n=F.count("*"))
        if metrics["n"] > MAX_GRAMS:
            raise ParameterError(
                f"{metrics['n']} grams are too many for one model: lower order or training_bytes"
            )
        trees = {
            lang: build_context_tree(
                lang_counts["gram"].to_numpy(np.uint64),
                lang_counts["n"].to_numpy(),
                order,
            )
            for lang, lang_counts in ngram_counts.toArrow().to_pandas().groupby("lang")
        }
        return cls(trees, order)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` under uniform priors, and its code length in ``bits_per_byte``.

        The full text is lowercased and scored, with ties broken by language name. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model is empty. Each row is classified from its text alone,
        without a shuffle. Existing columns are preserved unless an output column has the same name.
        """
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(self.trees)
        order = self.order
        prediction = map_texts(
            lambda chunks: _predict_languages(chunks, broadcast_trees.value, order),
            "struct<lang_pred: string, score: double, bits_per_byte: double>",
            F.col("text"),
        )
        predictions = docs.select(as_doc_struct(docs), prediction.alias("prediction"))
        return unpack_doc_struct(
            predictions,
            docs.columns,
            **{name: F.col("prediction")[name] for name in _PREDICTION_FIELDS},
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        max_bits_per_byte: float = MAX_BITS_PER_BYTE,
    ) -> DataFrame:
        """Return the unmodified rows whose language is identified with a score of at least ``min_score``.

        The score is relative to the trained languages, so text in an unseen script can still score high. Such text is
        filtered out because its code length exceeds ``max_bits_per_byte``.

        An empty model gives no basis for rejecting a text, so it only filters out texts without letters.
        """
        if not self.trees:
            return docs.where(F.col("text").rlike(_LETTER))
        predictions = self.predict(docs.select("text", as_doc_struct(docs)))
        meets_thresholds = (F.col("score") >= min_score) & (
            F.col("bits_per_byte") <= max_bits_per_byte
        )
        return predictions.where(
            (F.col("lang_pred") != UNDETERMINED) & meets_thresholds
        ).select("doc.*")


def _sample_training_data(labelled_docs: DataFrame, training_bytes: int) -> DataFrame:
    valid_docs = labelled_docs.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    hashed_docs = valid_docs.select(
        "lang",
        "text",
        (F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63).alias("draw"),
    )
    lang_stats = Lookup.of(
        hashed_docs.groupBy("lang").agg(
            F.expr("sum(octet_length(text)) size"), F.expr("min(draw) least")
        )
    )
    bytes_per_lang = training_bytes / max(lang_stats.table.count(), 1)
    sample = lang_stats.join_onto(hashed_docs, ["lang"]).where(
        F.col("draw") <= F.greatest(bytes_per_lang / F.col("size"), "least")
    )
    return sample.select("lang", "text").distinct()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the normalized texts and each text's offset. Contexts are left-padded with spaces."""
    words = split_words(pc.utf8_lower(texts), _LETTERS_ONLY)
    ngrams = sliding_uint64(bytes(7) + words.data)[: len(words.data)].byteswap()
    offsets = words.starts[words.firsts]
    for prefix_len in range(1, order + 1):
        positions = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[positions] = ngrams[positions] & suffix_mask(
            prefix_len
        ) | _SPACES & ~suffix_mask(prefix_len)
    return ngrams & suffix_mask(order + 1), offsets


def _predict_languages(
    chunks: Iterator[pa.Array], trees: dict[str, list[Level]], order: int
) -> Iterator[pa.Array]:
    languages = pa.array([*trees, UNDETERMINED])
    # Cache code lengths per task so the trees are traversed only for uncached n-grams.
    empty_cache = pd.Index([], np.uint64), np.empty((len(trees), 0))
    cached_ngrams, cached_lengths = empty_cache
    for texts in chunks:
        ngrams, offsets = _extract_ngrams(texts, order)
        if cached_lengths.size > _MAX_CACHED_CODE_LENGTHS:
            cached_ngrams, cached_lengths = empty_cache
        slots = cached_ngrams.get_indexer(ngrams)
        cache_misses = np.flatnonzero(slots < 0)
        new_slots, new_ngrams = pd.factorize(ngrams[cache_misses], sort=True)
        slots[cache_misses] = len(cached_ngrams) + new_slots

        best_lang = np.full(len(texts), len(trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if trees and len(ngrams):
            cached_ngrams = cached_ngrams.append(pd.Index(new_ngrams))
            cached_lengths = np.hstack(
                [
                    cached_lengths,
                    [code_lengths(tree, new_ngrams) for tree in trees.values()],
                ]
            )
            non_empty = np.flatnonzero(np.diff(offsets))
            bits = np.stack(
                [
                    np.add.reduceat(lengths.take(slots), offsets[non_empty])
                    for lengths in cached_lengths
                ]
            )
            has_letter = pc.match_substring_regex(
                texts.take(non_empty), _LETTER
            ).to_numpy(zero_copy_only=False)
            valid_rows = non_empty[has_letter]
            bits = bits[:, has_letter]
            best_lang[valid_rows] = bits.argmin(axis=0)
            score[valid_rows] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[valid_rows] = bits.min(axis=0) / np.diff(offsets)[valid_rows]
        yield pa.StructArray.from_arrays(
            [
                languages.take(best_lang),
                score,
                pa.array(bits_per_byte, from_pandas=True),
            ],
            _PREDICTION_FIELDS,
        )
