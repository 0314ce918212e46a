"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Every document has a deterministic pseudo-random sampling hash, ``draw``. A source meets its target with a number of
full passes over its documents, plus a partial pass over those whose hash is below a threshold. The threshold comes from
a histogram of word counts over the leading hash bits, in which only the boundary bucket is refined. A larger budget
only raises thresholds, so the mixes of one corpus are nested: each is a superset of every smaller one.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake.llm.documents import WORD_PATTERN, text, unique_column_name

# A plan has a row for each source and is broadcast.
MAX_SOURCES = 1_000_000

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10

Source = str | None


def with_size_and_sampling_hash(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the word count, and ``draw``, a sampling hash that depends only on the id, text and seed."""
    return documents.withColumns(
        {
            "size": regexp_count(text(), lit(WORD_PATTERN)).cast("long"),
            "draw": _sampling_hash(seed),
        }
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long"), text()),
        64 - _SAMPLING_HASH_BITS,
    )


def _source_key() -> Column:
    return make_valid_utf8(col("source").cast("string"))


@dataclass(frozen=True)
class Mix:
    """A sampling ``plan``: ``source``, ``source_size``, ``target``, full ``passes`` and partial-pass ``threshold``."""

    plan: DataFrame

    def assign(self, sized_docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``copies`` and ``taken``, the number of words sampled from the row."""
        with_plan, plan_col = self._with_share(sized_docs)
        copies = _copy_count(col(plan_col), col("draw"))
        plan_fields = {name: col(plan_col)[name] for name in ("source_size", "target")}
        return with_plan.withColumns(
            {**plan_fields, "copies": copies, "taken": copies * col("size")}
        ).drop(plan_col)

    def take(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return the mixed corpus, with each row unchanged and repeated as often as it is sampled. Needs no shuffle.

        ``seed`` must match the one passed to ``with_size_and_sampling_hash``. Sources not in the plan are dropped.
        """
        with_plan, plan_col = self._with_share(documents)
        copy_col = unique_column_name(with_plan, "copy")
        repeats = array_repeat(
            lit(0), _copy_count(col(plan_col), _sampling_hash(seed)).cast("int")
        )
        return with_plan.withColumn(copy_col, explode(repeats)).drop(plan_col, copy_col)

    def _with_share(self, df: DataFrame) -> tuple[DataFrame, str]:
        plan_col = unique_column_name(df, "share")
        plan_df = broadcast(self.plan.select(struct("*").alias(plan_col)))
        return (
            df.join(plan_df, _source_key().eqNullSafe(col(plan_col)["source"]), "left"),
            plan_col,
        )


def _copy_count(source_plan: Column, sampling_hash: Column) -> Column:
    return coalesce(
        source_plan["passes"] + (sampling_hash < source_plan["threshold"]).cast("long"),
        lit(0),
    )


def plan_mixes(
    sized_docs: DataFrame,
    weight_fn: Callable[[list[Source]], Iterable[float]],
    budgets: Sequence[float],
    max_repeats: int = 1,
    max_sources: int = MAX_SOURCES,
) -> list[Mix]:
    """Plan one mix per budget (a multiple of the total word count). Materialize ``sized_docs``: it is read repeatedly.

    ``weight_fn`` maps the ``source`` values, sorted by code point with null last as a separate source, to weights.
    Targets are capped at ``max_repeats`` times the source size; see ``allocate_budget``. Documents are never split. The
    boundary document is included if that is at least as close to the target, so a source is off by at most half a
    document. Rows with the same id and text share a hash and count as one document. Sources without words are skipped.
    """
    spark = sized_docs.sparkSession
    sized_docs = sized_docs.select(_source_key().alias("source"), "size", "draw")
    totals = (
        sized_docs.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(f"the documents have more than {max_sources} sources")
    sizes = dict(
        sorted(map(tuple, totals), key=lambda row: (row[0] is None, row[0] or ""))
    )
    weights = dict(zip(sizes, weight_fn(list(sizes))))

    limits = {source: max_repeats * size for source, size in sizes.items()}
    targets = {
        (mix_id, source): target
        for mix_id, budget in enumerate(budgets)
        for source, target in allocate_budget(
            Fraction(budget) * sum(sizes.values()), weights, limits
        ).items()
    }
    passes_and_remainders = {
        key: divmod(target, sizes[key[1]] or 1) for key, target in targets.items()
    }
    thresholds = _find_thresholds(
        sized_docs,
        {
            key: float(remainder)
            for key, (_, remainder) in passes_and_remainders.items()
            if remainder
        },
    )

    def build_plan_row(key: tuple[int, Source]) -> tuple:
        return (
            key[1],
            sizes[key[1]],
            float(targets[key]),
            passes_and_remainders[key][0],
            thresholds.get(key, 0),
        )

    schema = (
        "source string, source_size long, target double, passes long, threshold long"
    )
    plans = [
        [build_plan_row((mix_id, source)) for source in sizes]
        for mix_id in range(len(budgets))
    ]
    return [Mix(_create_local_df(spark, rows, schema)) for rows in plans]


def allocate_budget(
    budget: Fraction, weights: dict[Source, float], limits: dict[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at its limit and redistributing the excess to the others."""
    targets = dict.fromkeys(limits, Fraction(0))
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    # This order puts every source that reaches its limit before any that does not.
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]),
            budget * positive_weights[source] / remaining_weight,
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _find_thresholds(
    sized_docs: DataFrame, target_words: dict[tuple[int, Source], float]
) -> dict[tuple[int, Source], int]:
    """For each mix and source, find the sampling hash threshold that selects approximately ``target_words`` words.

    Each iteration refines the boundary buckets by the next hash bits, until each contains a single distinct hash.
    """
    thresholds = {}
    searches = [
        (mix_id, source, 0, word_count)
        for (mix_id, source), word_count in target_words.items()
    ]
    shift = _SAMPLING_HASH_BITS
    while searches:
        shift -= _BUCKET_BITS
        searches_df = _create_local_df(
            sized_docs.sparkSession,
            searches,
            "mix int, sought string, prefix long, wanted double",
        )
        searches = []
        for boundary in _find_boundary_buckets(
            sized_docs, searches_df, shift
        ).collect():
            if boundary.lowest == boundary.highest:
                thresholds[boundary.mix, boundary.source] = boundary.lowest + (
                    2 * boundary.lacking >= boundary.words
                )
            else:
                searches.append(
                    (boundary.mix, boundary.source, boundary.bucket, boundary.lacking)
                )
    return thresholds


def _find_boundary_buckets(
    sized_docs: DataFrame, searches_df: DataFrame, shift: int
) -> DataFrame:
    """Return the bucket where each search's cumulative word count reaches its target, and the words needed from it."""
    matches_prefix = shiftright("draw", shift + _BUCKET_BITS) == col("prefix")
    histogram = (
        sized_docs.where(col("size") > 0)
        .join(
            broadcast(searches_df),
            col("source").eqNullSafe(col("sought")) & matches_prefix,
        )
        .groupBy("mix", "source", "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("mix", "source").orderBy("bucket")
    ) - col("words")
    remaining_words = col("lacking")
    return histogram.withColumn("lacking", col("wanted") - preceding_words).where(
        (remaining_words > 0) & (remaining_words <= col("words"))
    )


def _create_local_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
