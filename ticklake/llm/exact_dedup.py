"""Incremental exact deduplication of a growing corpus, using a stateful stream.

The state store (RocksDB, no TTL) has one entry per digest: the id of the first document with that digest and its
*locator*, the file path and row index of its text. No text is kept in the state. When a digest matches, both texts
are fetched by locator and compared byte by byte, so a hash collision never marks a document as a duplicate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from ticklake.llm.bloom import bloom_filter_predicate
from ticklake.llm.documents import join_lookup, text_bytes, unique_column_name
from ticklake.sources.datasets import stream_parquet
from ticklake.sources.table import Table
from ticklake.sources.workspace import materialize, scratch_space, get_shared_folder
from ticklake.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

# ``variant`` holds the text on a hash collision (same digest as the first document, different text); otherwise null.
_LEDGER_SCHEMA = (
    "doc_id long, locator struct<file: string, row: long>, digest binary, first_id long, is_copy boolean, "
    "variant binary"
)
# File paths are hashed into this many buckets to bound the size of the IN list used for file pruning.
_FILE_BUCKETS = 65_536


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest function."""
    return unhex(sha2(content, 256))


class ExactDedup(StreamJob):
    """Streaming job that records whether each document in ``source`` is a duplicate, in a ``ledger`` table at ``path``.

    The source is a Parquet file or directory with ``schema``. Files may be added at any time but must be immutable,
    because locators reference their rows. Texts are compared without normalisation, and null equals the empty string.
    Every row is treated as a separate document, regardless of its id.
    """

    output_mode = "update"
    # By default Spark keeps a state store open per partition, even after the stream ends. Micro-batches are few and
    # large here, so each task opens and closes its own store, and native memory scales with the core count instead.
    settings = ROCKSDB_STATE_SETTINGS | {
        "spark.sql.streaming.stateStore.unloadOnCommit": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType | str,
        path: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source)
        self.schema = schema
        self.digest = digest
        self.ledger = Table(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self.checkpoint = f"{path}/checkpoint"

    @property
    def tables(self) -> list[Table]:
        return [self.ledger]

    def update(self, max_files_per_trigger: int | None = None) -> None:
        """Ingest the files added since the last update."""
        self.catch_up(
            stream_parquet(self.spark, self.source, self.schema, max_files_per_trigger),
            self.checkpoint,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the union of the new documents, without their texts, and the state entries for their digests."""
        new_docs = stream.select(
            col("doc_id").cast("long"),
            _row_locator(stream).alias("locator"),
            self.digest(text_bytes()).alias("digest"),
        )
        # A retried micro-batch keeps its timestamp, so a state entry never changes once stored. Using min also lets
        # partial aggregation reduce a heavily duplicated digest to one row per task before the shuffle.
        timestamped = new_docs.withColumn("seen_at", current_timestamp())
        state_rows = timestamped.groupBy("digest").agg(
            F.min(struct("seen_at", "doc_id", "locator")).alias("first")
        )
        return new_docs.unionByName(state_rows, allowMissingColumns=True)

    def process(self, batch: DataFrame, load: int) -> None:
        # Run the joins in the caller's session, because the streaming session would not split skewed join keys.
        with scratch_space(self.spark) as persist:
            batch_df = persist(batch)
            if not self.ledger.has_load(load):
                state_rows = batch_df.filter(col("first").isNotNull()).select(
                    "digest", "first"
                )
                new_docs = (
                    batch_df.filter(col("first").isNull())
                    .drop("first")
                    .join(state_rows, "digest")
                )
                self.ledger.append(self._compare_hits(persist(new_docs), persist), load)

    def _compare_hits(
        self, new_docs: DataFrame, persist: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        new_docs = new_docs.withColumns(
            {"first_id": col("first.doc_id"), "first_at": col("first.locator")}
        )
        is_match = col("locator") != col("first_at")
        matches = new_docs.filter(is_match)
        texts = persist(
            self._fetch(
                matches.select(explode(array("locator", "first_at")).alias("locator"))
            )
        )
        pairs = matches.join(texts, "locator", "left").join(
            texts.toDF("first_at", "original"), "first_at", "left"
        )
        is_duplicate = coalesce(
            col("content") == col("original"),
            raise_error(concat(lit("a document has gone from "), col("first_at.file"))),
        )
        compared = pairs.withColumns(
            {"is_copy": is_duplicate, "variant": when(~is_duplicate, col("content"))}
        )
        first_occurrences = new_docs.filter(~is_match).withColumn("is_copy", lit(False))
        return compared.unionByName(first_occurrences, allowMissingColumns=True)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read ``locator`` and ``content`` for ``locators`` plus a few false positives, pruning unneeded files."""
        bucket_expr = f"pmod(xxhash64(locator.file), {_FILE_BUCKETS})"
        bucket_ids = [
            str(bucket_id)
            for (bucket_id,) in locators.selectExpr(bucket_expr).distinct().collect()
        ]
        source_df = self._read_source()
        texts = source_df.select(
            _row_locator(source_df).alias("locator"), text_bytes().alias("content")
        )
        if not bucket_ids:
            return texts.limit(0)
        return texts.filter(f"{bucket_expr} IN ({', '.join(bucket_ids)})").filter(
            bloom_filter_predicate(col("locator"), locators)
        )

    def _read_source(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.source, recursiveFileLookup=True
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``locator``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` per ingested document.

        Exactly one row is kept per group of identical texts: the one with the largest id, with null ids ranked lowest.
        Ties go to the row that comes last in the source.
        """
        ledger = self.ledger.read()
        content_key = struct("digest", "variant")
        groups = ledger.groupBy(content_key.alias("content")).agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return join_lookup(ledger, content_key, groups).select(
            "doc_id",
            "locator",
            "digest",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
        )

    def unique_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding those that ``groups`` marks as not kept."""
        source_df = self._read_source()
        locator_col = unique_column_name(source_df, "locator")
        duplicates = materialize(
            self.groups().filter(~col("kept")).select(col("locator").alias(locator_col))
        )
        with_locator = source_df.withColumn(locator_col, _row_locator(source_df))
        is_candidate = bloom_filter_predicate(col(locator_col), duplicates)
        false_positives = with_locator.filter(is_candidate).join(
            duplicates, locator_col, "left_anti"
        )
        return (
            with_locator.filter(~is_candidate)
            .unionByName(false_positives)
            .drop(locator_col)
        )


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def deduplicate_once(
    spark: SparkSession, source: str, schema: StructType | str
) -> ExactDedup:
    """Run the stream over the current contents of ``source``, with temporary state deleted on application exit."""
    state_dir = get_shared_folder(spark).scratch("exact_dedup")
    state_dir.discard_on_exit()
    job = ExactDedup(spark, source, schema, state_dir.path)
    job.update()
    return job


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per text, chosen as in ``ExactDedup.groups``. Rows are first staged as Parquet to get locators."""
    staging_dir = get_shared_folder(documents.sparkSession).scratch("corpus")
    staging_dir.discard_on_exit()
    staging_dir.write_parquet(documents)
    return deduplicate_once(
        documents.sparkSession, staging_dir.path, documents.schema
    ).unique_documents()
