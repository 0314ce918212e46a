"""Score texts with a class-based bigram language model (Brown et al., Computational Linguistics 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending an end token.
Exchange clustering assigns each frequent word individually. Rare words have too few contexts for that, so they
are clustered in suffix buckets, which also gives out-of-vocabulary words a class.

Exact word counts are stored in a vocabulary table that grows with the corpus. Tasks receive only a bounded lexicon
of the most frequent words, which are the hot keys. Counts and classes for all other words are looked up with a join.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    from_json,
    inline,
    lag,
    lead,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ticklake.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    summarise_texts,
    unpack_binary,
    with_computed_columns,
)
from ticklake.llm.documents import text_bytes, unique_column_name
from ticklake.llm.word_classes import (
    BIGRAM_SHARD_SCHEMA,
    BOUNDARY,
    Clustering,
    Layout,
    cluster_units,
    count_bigrams,
)
from ticklake.sources.workspace import materialize, scratch_space

# Together with the maximum word length, this limits the broadcast lexicon to 16 MB.
MAX_LEXICON_WORDS = 262_144
_MAX_LEXICON_WORD_BYTES = 48
_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 4_093
# Hash width of the filter that lets most rare words skip a join. Saturation adds join rows but does not change results.
_FILTER_BITS = 22
# An out-of-lexicon word, with its class and its neighbours' classes, assuming all such words use their suffix class.
_RARE_WORD_SCHEMA = (
    "struct<word: binary, place: int, before: int, assumed: int, after: int>"
)
_UNRESOLVED_BIGRAM_SCHEMA = (
    "before long, before_word binary, after long, after_word binary"
)


@dataclass(frozen=True)
class Lexicon:
    """The top ``words`` and their ``counts``, by descending frequency. The first ``solo`` are clustered individually.

    The hot clustering units are the boundary token, those first words and the suffix buckets. Frequent words that
    do not fit in the lexicon are assigned the subsequent unit IDs.
    """

    words: pa.BinaryArray
    counts: np.ndarray
    solo: int

    @property
    def first_ending(self) -> int:
        """The unit ID of the first suffix bucket."""
        return 1 + self.solo

    @property
    def units(self) -> int:
        """The number of hot units."""
        return self.first_ending + _SUFFIX_BUCKETS

    @cached_property
    def _places(self) -> dict[bytes, int]:
        """The word-to-index map, cached per task because building it costs far more than one chunk's lookups."""
        return dict(
            zip(self.words.to_numpy(zero_copy_only=False), range(len(self.words)))
        )

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hot unit (falling back to its suffix unit) and its count (0 if not in the lexicon)."""
        lookups = map(
            self._places.get,
            words.to_numpy(zero_copy_only=False),
            repeat(len(self.words)),
        )
        indices = np.fromiter(lookups, np.int32, len(words))
        units = np.where(
            indices < self.solo, 1 + indices, self.first_ending + _hash_suffixes(words)
        )
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. ``vocabulary`` is a materialized table with the ``count`` of every ``word``.

    ``word_classes`` stores the ``class`` of every individually clustered ``word`` that is not in the lexicon.
    """

    vocabulary: DataFrame
    word_classes: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    words_per_class: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.clustering.bigrams.sum())

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct training tokens."""
        return int(self.words_per_class.sum()) + (self.tokens > 0)

    def log_steps(self) -> np.ndarray:
        """Return, for each class pair, the log10 probability of a transition to an unseen word in the second class.

        Transitions are interpolated with class frequencies (Witten-Bell smoothing). Emissions use add-one smoothing
        with one extra entry per class for unseen words, so a token's probability is the unseen-word probability
        times (count + 1). The end token has a dedicated class.
        """
        bigrams = self.clustering.bigrams
        class_counts = bigrams.sum(axis=0)
        num_successors = np.maximum(np.count_nonzero(bigrams, axis=1, keepdims=True), 1)
        frequencies = (class_counts + 1) / (class_counts + 1).sum()
        transitions = (bigrams + num_successors * frequencies) / (
            bigrams.sum(axis=1, keepdims=True) + num_successors
        )
        return np.log10(transitions / (class_counts + self.words_per_class + 1))


def train_class_model(
    documents_df: DataFrame,
    classes: int = 48,
    steps: int = 10,
    min_word_count: int = 20,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> ClassModel:
    """Train a class-based bigram model on every token of every row, including duplicate rows.

    Words that occur at least ``min_word_count`` times are clustered individually. One of the ``classes`` is reserved
    for the end token. ``lexicon_words`` limits the lexicon size and does not affect scores.
    """
    partial_counts_df = summarise_texts(
        documents_df, text_bytes(), "word binary, ending long, count long", _count_words
    )
    vocabulary_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    top_words = _get_most_frequent_words(
        vocabulary_df.filter(length("word") <= _MAX_LEXICON_WORD_BYTES), lexicon_words
    )
    counts = top_words["count"].to_numpy()
    num_hot_words = int(np.count_nonzero(counts >= min_word_count))
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.binary()), counts, num_hot_words
    )

    is_frequent = col("count") >= min_word_count
    ranked_df = _rank_words(vocabulary_df.filter(is_frequent))
    overflow_df = ranked_df.filter(col("rank") > num_hot_words).select(
        "word", "ending", (col("rank") + _SUFFIX_BUCKETS).alias("unit")
    )
    num_overflow = overflow_df.count()
    suffix_stats_df = vocabulary_df.groupBy("ending").agg(
        count_if(~is_frequent).alias("words"), F.sum("count").alias("tokens")
    )
    suffixes, words_per_suffix, token_counts = (
        values.to_numpy() for values in suffix_stats_df.toArrow().columns
    )

    layout = Layout.of(
        documents_df.sparkSession,
        lexicon.units + num_overflow,
        lexicon.units,
        int(token_counts.sum()),
    )
    # Rank all words before the suffix buckets so that the lexicon size does not affect any clustering iteration.
    unit = col("unit")
    rank = (
        when(unit <= num_hot_words, unit)
        .when(unit < lexicon.units, unit + num_overflow)
        .otherwise(unit - _SUFFIX_BUCKETS)
    )
    with scratch_space(documents_df.sparkSession) as store:
        shards_df, pairs_df = _count_bigrams(
            documents_df, lexicon, overflow_df, layout, store
        )
        clustering, assignments_df = cluster_units(
            shards_df, pairs_df, layout, rank, classes, steps
        )

    word_classes_df = materialize(
        overflow_df.join(assignments_df.hint("merge"), "unit").select("word", "class")
    )
    words_per_unit = np.concatenate(
        [
            [0],
            np.ones(num_hot_words),
            np.bincount(suffixes, words_per_suffix, _SUFFIX_BUCKETS),
        ]
    )
    words_per_class = np.bincount(clustering.classes, words_per_unit, classes)
    for class_id, num_words in word_classes_df.groupBy("class").count().collect():
        words_per_class[class_id] += num_words
    return ClassModel(
        vocabulary_df, word_classes_df, lexicon, clustering, words_per_class
    )


def score_texts(documents_df: DataFrame, model: ClassModel) -> DataFrame:
    """Score documents, replacing ``text`` with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability under the model, and
    ``base_score`` is the same under an add-one unigram model of the same corpus. Null or empty text is scored as just
    the end token. A model trained on no documents treats every token as unknown but still returns finite scores.
    """
    row_id_col, stats_col, rare_col, correction_col = (
        unique_column_name(documents_df, name)
        for name in ("row", "own", "rare", "change")
    )
    schema = f"{stats_col} struct<tokens: long, known: long, counts: double, steps: double, rare_words: array<{_RARE_WORD_SCHEMA}>>"
    score_fn = partial(_score_chunk, model.lexicon, model.clustering, model.log_steps())
    partial_scores_df = with_computed_columns(
        documents_df, text_bytes(), schema, score_fn
    ).drop("text")
    partial_scores_df = materialize(
        partial_scores_df.withColumn(row_id_col, monotonically_increasing_id())
    )

    rare_stats = struct(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("counts")
    )
    rare_words_df = partial_scores_df.select(
        row_id_col, explode(f"{stats_col}.rare_words.word").alias("word")
    ).join(model.vocabulary, "word")
    joined_df = partial_scores_df.join(
        rare_words_df.groupBy(row_id_col).agg(rare_stats.alias(rare_col)),
        row_id_col,
        "left",
    )
    corrections_df = _compute_transition_corrections(
        partial_scores_df.select(
            col(row_id_col).alias("row"), inline(f"{stats_col}.rare_words")
        ),
        model,
    )
    joined_df = joined_df.join(
        corrections_df.toDF(row_id_col, correction_col), row_id_col, "left"
    )

    num_tokens = col(f"{stats_col}.tokens")
    num_known, log_counts = (
        col(f"{stats_col}.{name}") + coalesce(f"{rare_col}.{name}", lit(0))
        for name in ("known", "counts")
    )
    log_prob = log_counts + col(f"{stats_col}.steps") + coalesce(correction_col, lit(0))
    output_cols = {
        "n_tokens": num_tokens,
        "n_known": num_known,
        "base_score": log_counts
        - num_tokens * math.log10(model.tokens + model.distinct_tokens + 1),
        "score": log_prob,
        "perplexity": F.pow(10.0, -log_prob / num_tokens),
    }
    return joined_df.withColumns(output_cols).drop(
        row_id_col, stats_col, rare_col, correction_col
    )


def _compute_transition_corrections(
    rare_words_df: DataFrame, model: ClassModel
) -> DataFrame:
    """Sum, per ``row``, the score corrections from giving out-of-lexicon words their own class, not their suffix class."""
    log_steps = from_json(
        lit(json.dumps(model.log_steps().tolist())), "array<array<double>>"
    )
    position, prev_class, suffix_class, next_class, word_class = map(
        col, ("place", "before", "assumed", "after", "class")
    )
    window = Window.partitionBy("row").orderBy(position)
    actual_prev_class = when(
        lag(position).over(window) == position - 1, lag(word_class).over(window)
    ).otherwise(prev_class)
    incoming_delta = (
        log_steps[actual_prev_class][word_class] - log_steps[prev_class][suffix_class]
    )
    outgoing_delta = (
        log_steps[word_class][next_class] - log_steps[suffix_class][next_class]
    )
    # Attribute a transition between two corrected words to the second one to avoid double counting.
    correction = incoming_delta + when(
        lead(position).over(window) == position + 1, 0.0
    ).otherwise(outgoing_delta)
    corrections_df = rare_words_df.join(model.word_classes, "word").select(
        "row", correction.alias("change")
    )
    return corrections_df.groupBy("row").agg(F.sum("change"))


def _rank_words(words_df: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` in lexicon order. Words that exceed the lexicon's length limit rank last."""
    sorted_df = words_df.orderBy(
        length("word") > _MAX_LEXICON_WORD_BYTES, desc("count"), "word"
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed_df.groupBy("part")
        .agg(F.min("id").alias("id"), count("*").alias("words"))
        .toArrow()
        .sort_by("part")
    )
    offsets = (
        1
        + lengths_to_offsets(partition_stats["words"].to_numpy())[:-1]
        - partition_stats["id"].to_numpy()
    )
    offsets_df = words_df.sparkSession.createDataFrame(
        pa.table({"part": partition_stats["part"], "shift": offsets})
    )
    return indexed_df.join(broadcast(offsets_df), "part").withColumn(
        "rank", col("id") + col("shift")
    )


def _get_most_frequent_words(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by count, using a log-scale histogram to prune most others before sorting."""
    magnitude = floor(log2("count") * 4)
    histogram = vocabulary_df.groupBy(magnitude).agg(count("*")).collect()
    min_magnitude, num_words = 0, 0
    for min_magnitude, bin_count in sorted(histogram, reverse=True):
        num_words += bin_count
        if num_words >= limit:
            break
    return (
        vocabulary_df.filter(magnitude >= min_magnitude)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _hash_suffixes(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word's trailing bytes into a suffix bucket."""
    data, offsets = unpack_binary(words)
    hashes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        hashes = (
            hashes * 257 + data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return hashes % _SUFFIX_BUCKETS


def _count_words(chunks: Iterator[pa.Array]) -> Iterator[list]:
    for words in map(Words.of, chunks):
        yield [words.distinct, _hash_suffixes(words.distinct), np.bincount(words.codes)]


def _insert_boundaries(
    units: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Insert a boundary token after each text in a sequence of word units."""
    sequence = np.full(len(units) + num_texts, BOUNDARY, np.int32)
    sequence[np.arange(len(units)) + text_indices] = units
    return sequence


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Hash each full word to ``_FILTER_BITS`` bits."""
    data, offsets = unpack_binary(words)
    byte_positions = (
        np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ).astype(np.uint32)
    mixed = (byte_positions << 8 | data) * np.uint32(0x9E3779B1)
    mixed = (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B)
    return (
        np.add.reduceat(mixed, offsets[:-1], dtype=np.uint32) >> (32 - _FILTER_BITS)
    ).astype(np.int32)


def _count_bigrams(
    documents_df: DataFrame,
    lexicon: Lexicon,
    overflow_df: DataFrame,
    layout: Layout,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Count bigrams in one scan, returning shards for those the lexicon resolves and unit-pair counts for the rest.

    ``overflow_df`` holds the words that have their own unit but are not in the lexicon. An out-of-lexicon word whose
    hash matches one of them is resolved with a join, and falls back to its suffix unit if the join finds no match.
    """
    hashes_df = summarise_texts(
        overflow_df,
        col("word"),
        "place int",
        partial(map, lambda words: [_hash_words(words)]),
    )
    overflow_filter = np.zeros(2**_FILTER_BITS, bool)
    overflow_filter[hashes_df.distinct().toArrow()["place"].to_numpy()] = True
    hot_lexicon = replace(
        lexicon,
        words=lexicon.words.take(np.arange(lexicon.solo)),
        counts=np.ones(lexicon.solo, bool),
    )

    def resolve_units(
        unresolved_pairs: list[list[pa.Array]], texts: pa.Array
    ) -> np.ndarray:
        """Return the texts' units, with -1 for words that need the join. Append their bigrams to ``unresolved_pairs``."""
        words = Words.of(texts)
        units, in_lexicon = hot_lexicon.look_up(words.distinct)
        needs_join = (in_lexicon == 0) & overflow_filter[_hash_words(words.distinct)]
        # The boundary takes dictionary code 0. Like all resolved words, it is emitted as an empty byte string.
        codes = _insert_boundaries(words.codes + 1, words.owners, len(texts))
        units, needs_join = np.append(BOUNDARY, units), np.append(False, needs_join)
        word_keys = pc.if_else(
            needs_join, pa.concat_arrays([pa.array([b""]), words.distinct]), b""
        )
        sequence = np.where(needs_join, -1, units).astype(np.int32)[codes]
        unresolved_positions = np.flatnonzero(
            (sequence < 0) | (np.roll(sequence, 1) < 0)
        )
        pair_codes = codes[unresolved_positions - 1], codes[unresolved_positions]
        unresolved_pairs.append(
            [
                values
                for side in pair_codes
                for values in (pa.array(units[side]), word_keys.take(side))
            ]
        )
        return sequence

    def count_partition(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        """Yield batches whose rows hold either a partial shard or an unresolved pair, with nulls in the other columns."""
        unresolved_pairs = []
        for shards in count_bigrams(
            map(partial(resolve_units, unresolved_pairs), chunks), layout
        ):
            yield [
                *shards,
                *(
                    pa.nulls(len(shards[0]), dtype)
                    for dtype in [pa.int64(), pa.binary()] * 2
                ),
            ]
            while unresolved_pairs:
                pairs = unresolved_pairs.pop()
                yield [
                    *(pa.nulls(len(pairs[0]), values.type) for values in shards),
                    *pairs,
                ]

    bigrams_df = store(
        summarise_texts(
            documents_df,
            text_bytes(),
            f"{BIGRAM_SHARD_SCHEMA}, {_UNRESOLVED_BIGRAM_SCHEMA}",
            count_partition,
        )
    )
    shards_df = bigrams_df.select("lane", "size", "cells").filter(
        col("lane").isNotNull()
    )
    pairs_df = bigrams_df.drop(*shards_df.columns).filter(col("before").isNotNull())
    for side in ("before", "after"):
        # Include the unit in the join key to avoid skew: resolved words would otherwise all land in one partition.
        join_keys = [side, f"{side}_word"]
        word_units_df = overflow_df.select(
            col("ending") + lexicon.first_ending, "word", "unit"
        ).toDF(*join_keys, "own")
        pairs_df = (
            pairs_df.join(word_units_df, join_keys, "left")
            .withColumn(side, coalesce("own", side))
            .drop("own")
        )
    return shards_df, pairs_df.groupBy("before", "after").count()


def _score_chunk(
    lexicon: Lexicon, clustering: Clustering, log_steps: np.ndarray, texts: pa.Array
) -> list[pa.Array]:
    """Compute each text's partial score from the lexicon and list its out-of-lexicon words."""
    words, num_texts = Words.of(texts), len(texts)
    units, counts = lexicon.look_up(words.distinct)
    classes = clustering.classes[
        _insert_boundaries(units[words.codes], words.owners, num_texts)
    ]
    num_tokens = np.bincount(words.owners, minlength=num_texts) + 1
    is_rare = (counts == 0)[words.codes]
    num_rare_words = np.bincount(words.owners[is_rare], minlength=num_texts)
    end_token_count = clustering.bigrams[BOUNDARY].sum()
    positions = np.flatnonzero(is_rare) + words.owners[is_rare]
    context = [
        values.astype(np.int32)
        for values in (
            positions,
            classes[positions - 1],
            classes[positions],
            classes[positions + 1],
        )
    ]
    rare_words = pa.StructArray.from_arrays(
        [words.distinct.take(words.codes[is_rare]), *context],
        ["word", "place", "before", "assumed", "after"],
    )
    stats = {
        "tokens": num_tokens,
        "known": num_tokens - num_rare_words - (end_token_count == 0),
        "counts": np.bincount(
            words.owners, np.log10(counts + 1)[words.codes], num_texts
        )
        + np.log10(end_token_count + 1),
        "steps": np.add.reduceat(
            log_steps[np.roll(classes, 1), classes], np.cumsum(num_tokens) - num_tokens
        ),
        "rare_words": to_list_array(rare_words, num_rare_words),
    }
    return [pa.StructArray.from_arrays(list(stats.values()), list(stats))]
