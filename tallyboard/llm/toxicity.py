"""Document toxicity scoring based on the most toxic passages.

Each word is scored by its toxic-to-clean log-odds ratio with a Dirichlet prior (Monroe, Colaresi
and Quinn, 2008). A linear scan finds all maximal scoring segments, so a short toxic passage is not
diluted by a long clean document. Segment scores are converted to surprisal using an extreme value
distribution that accounts for document length, and the significant segments are aggregated into a
document-level feature for calibration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.calibration import fit_logistic, sigmoid
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.segments import ExtremeValueDistribution, maximal_segments
from tallyboard.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tallyboard.sources.scratch import materialize_and_release, scratch_block

# Prefix lengths used for stemming, so that unseen inflections score like seen ones.
_STEM_LENGTHS = (4, 5, 6)
# Prior pseudo-count per term, split between the classes in proportion to their word counts.
_PRIOR_COUNT = 2.0
# A term enters the lexicon only if its log-odds exceed the minimum by this many standard errors.
_STANDARD_ERRORS, _LEAST_LOG_ODDS = 2.5, 0.7
# Penalty for out-of-lexicon words, which ends a passage after a long enough run of clean text.
_NEUTRAL_SCORE = -0.02
# E-value threshold: a passage is significant if fewer than this many equally high-scoring
# passages are expected by chance in a clean text of the same length.
_SIGNIFICANCE = 0.05
_PRIOR_WEIGHTS = np.array([-4.0, 2.0])
_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
_PASSAGES_SCHEMA = "array<struct<start:int,stop:int,log_odds:double>>"


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their log-odds. A term is a stem, or a whole word with a trailing space."""

    terms: pa.Array
    log_odds: np.ndarray

    def segments(self, words: TokenizedTexts) -> pa.Array:
        """Return the maximal scoring segments of each text."""
        term_indices = (
            pc.index_in(_extract_terms(words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        term_scores = np.append(self.log_odds, _NEUTRAL_SCORE)[term_indices]
        scores = term_scores.reshape(len(_STEM_LENGTHS) + 1, -1).max(axis=0)[words.ids]
        toxic_indices = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(toxic_indices, words.offsets)
        all_segments = []
        counts = np.zeros(len(words.counts), dtype=np.int64)
        for text_index in np.flatnonzero(np.diff(bounds)):
            hits = toxic_indices[bounds[text_index] : bounds[text_index + 1]]
            # Segments never start or end inside a run of neutral words, so collapse each run.
            steps = np.empty(2 * len(hits) - 1)
            steps[0::2], steps[1::2] = (
                scores[hits],
                (np.diff(hits) - 1) * _NEUTRAL_SCORE,
            )
            hits, segments = hits - words.offsets[text_index], maximal_segments(
                steps.tolist()
            )
            all_segments += [
                (hits[i // 2], hits[j // 2] + 1, score) for i, j, score in segments
            ]
            counts[text_index] = len(segments)
        starts, stops, log_odds = np.reshape(all_segments, (-1, 3)).T
        spans = {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
        return arrays.make_list_array(
            counts, arrays.make_struct_array(**spans, log_odds=log_odds)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, null distribution and calibration weights fitted by ``fit_toxicity``."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 30_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_documents`` labelled ids, sampled by id hash.

    ``labels`` contains the id and ``toxic`` (0 or 1). Rows with a null in either are ignored, and
    an id with conflicting labels is treated as toxic. Near-duplicates are counted once. Calibration
    uses out-of-fold scores. If there are no toxic documents, every text gets the same low score.
    The lexicon includes every significant term, so its size is bounded only by the sample.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), frames.valid_text(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    labelled = frames.with_computed_columns(
        labelled, {"text": F.col("text")}, _min_hashes, "family long"
    )
    with scratch_block(documents.sparkSession):
        sample = materialize_and_release(
            labelled.groupBy("family", "toxic")
            .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
            .select("text", "toxic", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"))
        )
        lexicon, *fold_lexicons = _fit_lexicons(sample)
        broadcast_lexicons = documents.sparkSession.sparkContext.broadcast(
            fold_lexicons
        )
        schema = f"toxic boolean, n_words long, segments {_PASSAGES_SCHEMA}"
        held_out = frames.map_batches(
            sample, partial(_score_held_out_folds, broadcast_lexicons), schema
        ).toArrow()

    clean = held_out.filter(pc.invert(held_out["toxic"]))
    clean_scores = (
        clean["segments"].combine_chunks().flatten().field("log_odds").to_numpy()
    )
    null_distribution = ExtremeValueDistribution.fit(
        clean_scores, clean["n_words"].to_numpy().sum()
    )
    features, _ = _extract_calibration_features(
        null_distribution,
        held_out["segments"].combine_chunks(),
        held_out["n_words"].to_numpy(),
    )
    weights = fit_logistic(
        features, held_out["toxic"].to_numpy(), _PRIOR_WEIGHTS, strength=0.1
    )
    return ToxicityModel(lexicon, null_distribution, weights)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``passages`` (the significant segments).

    Each passage has a zero-based, half-open word range and its ``log_odds``. The score depends
    only on the text. Null and empty texts get the same score as a text with no passages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        local_model = broadcast_model.value
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        features, passages = _extract_calibration_features(
            local_model.chance, local_model.lexicon.segments(words), words.counts
        )
        return {"score": sigmoid(features @ local_model.weights), "passages": passages}

    inputs = {"text": frames.valid_text(text_column)}
    return frames.with_computed_columns(
        documents, inputs, score_batch, f"score double, passages {_PASSAGES_SCHEMA}"
    )


def _extract_calibration_features(
    null_distribution: ExtremeValueDistribution, segments: pa.Array, n_words: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the calibration features and significant segments of each text."""
    flat_segments = segments.flatten()
    text_indices = arrays.parent_indices(arrays.list_lengths(segments))
    surprisal = null_distribution.surprise(
        flat_segments.field("log_odds").to_numpy(), n_words[text_indices]
    )
    excess = np.maximum(surprisal + np.log(_SIGNIFICANCE), 0)
    total_excess = np.bincount(text_indices, excess, len(segments))
    counts = np.bincount(text_indices[excess > 0], minlength=len(segments))
    features = np.column_stack((np.ones(len(segments)), np.log1p(total_excess)))
    return features, arrays.make_list_array(counts, flat_segments.filter(excess > 0))


def _extract_terms(words: TokenizedTexts) -> pa.Array:
    """Return the lowercased vocabulary words, followed by their stems of each length."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    whole_words = pc.binary_join_element_wise(lowercased, "", " ")
    stems = [
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([whole_words, *stems])


def _min_hashes(batch: pa.RecordBatch) -> ColumnBatch:
    """Compute the MinHash of each text's shingles. Near-duplicates usually share this value."""
    words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
    text_indices, starts, stops = words.shingles(5)
    min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, words.hashes(starts, stops).view(np.int64))
    return {"family": min_hashes}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Count terms by fold and class. Rows with a null term hold the totals over all words.

    A word is counted once per document, so repetition adds no weight. A stem is counted once for
    each distinct word in the document that has it.
    """
    for batch in batches:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        text_word_keys = np.sort(
            (arrays.parent_indices(words.counts) << 32) | words.ids
        )
        text_indices, word_ids = np.divmod(
            text_word_keys[arrays.run_offsets(text_word_keys)[:-1]], 1 << 32
        )
        column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        terms = _extract_terms(words).dictionary_encode()
        whole_word_ids, *stem_ids_by_length = terms.indices.to_numpy().reshape(
            len(_STEM_LENGTHS) + 1, -1
        )[:, word_ids]
        counts = np.zeros((len(_COUNT_COLUMNS), len(terms.dictionary)), dtype=np.int64)
        offsets = column_indices[text_indices] * len(terms.dictionary)
        np.add.at(counts.ravel(), offsets + whole_word_ids, 1)
        yield dict(zip(_COUNT_COLUMNS, counts.sum(axis=1, keepdims=True), strict=True))
        for stem_ids in stem_ids_by_length:
            np.add.at(
                counts.ravel(), (offsets + stem_ids)[stem_ids != whole_word_ids], 1
            )
        yield {"term": terms.dictionary} | dict(
            zip(_COUNT_COLUMNS, counts, strict=True)
        )


def _fit_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Fit a lexicon on the full sample, followed by one per fold with that fold held out."""
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    toxic_count = sum(F.col(name) for name in _COUNT_COLUMNS[1::2])
    counts = materialize_and_release(
        frames.map_batches(sample, _count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter((toxic_count > 1) | F.isnull("term"))
    )
    totals = counts.filter("term IS NULL").first() or Row(
        **dict.fromkeys(_COUNT_COLUMNS, 0)
    )
    folds = range(_NUM_FOLDS)
    train_splits = [
        folds,
        *([fold for fold in folds if fold != held_out] for held_out in folds),
    ]
    lexicon_columns = [f"lexicon_{index}" for index in range(len(train_splits))]
    term_scores = (
        counts.dropna(subset="term")
        .select("term", *(_log_odds(totals, split) for split in train_splits))
        .toDF("term", *lexicon_columns)
        .dropna(how="all", subset=lexicon_columns)
        .toArrow()
    )
    tables = (
        term_scores.select(["term", name]).drop_null() for name in lexicon_columns
    )
    return [Lexicon(table[0].combine_chunks(), table[1].to_numpy()) for table in tables]


def _log_odds(totals: Row, folds: Sequence[int]) -> Column:
    """Return a term's log-odds over the given folds, or null if it is not significantly toxic."""
    class_sizes = {
        label: 1 + sum(totals[f"{label}_{f}"] for f in folds)
        for label in ("toxic", "clean")
    }
    toxic_count, clean_count = (
        sum(F.col(f"{label}_{f}") for f in folds)
        + _PRIOR_COUNT * size / sum(class_sizes.values())
        for label, size in class_sizes.items()
    )
    log_odds = F.log(toxic_count / class_sizes["toxic"]) - F.log(
        clean_count / class_sizes["clean"]
    )
    standard_error = F.sqrt(1 / toxic_count + 1 / clean_count)
    return F.when(
        log_odds - _STANDARD_ERRORS * standard_error > _LEAST_LOG_ODDS, log_odds
    )


def _score_held_out_folds(
    lexicons: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        order, offsets = arrays.group_by_key(batch["fold"].to_numpy())
        for start, stop in pairwise(offsets):
            fold_batch = batch.take(order[start:stop])
            words = TokenizedTexts(fold_batch["text"], ALPHANUMERIC_TABLE)
            segments = lexicons.value[fold_batch["fold"][0].as_py()].segments(words)
            yield {
                "toxic": fold_batch["toxic"],
                "n_words": words.counts,
                "segments": segments,
            }
