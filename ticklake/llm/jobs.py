"""Predefined reports that apply each corpus operator to a whole table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding), each a Parquet file or directory. Reports return digests where the operators return texts or token ids.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, format_string, lit, lower, sha2, size

from ticklake.llm.class_lm import score_texts, train_class_model
from ticklake.llm.documents import in_fold
from ticklake.llm.exact_dedup import deduplicate_once
from ticklake.llm.language_id import identify_languages, train_language_profiles
from ticklake.llm.line_dedup import drop_duplicate_lines
from ticklake.llm.mixing import Mix, plan_mixes, with_size_and_sampling_hash
from ticklake.llm.neighbours import VectorIndex
from ticklake.llm.sentence_pieces import round_trip
from ticklake.llm.simhash import group_near_duplicates
from ticklake.llm.toxicity import score_toxicity
from ticklake.sources.datasets import dataset_path
from ticklake.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring its schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def get_tokenizer_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def plan_standard_mix(sized_docs: DataFrame) -> Mix:
    """Plan a mix with weights cycling 3, 1, 2, a budget of 1.5x the word count and at most two passes per source."""
    return plan_mixes(
        sized_docs, lambda sources: cycle([3, 1, 2]), budgets=[1.5], max_repeats=2
    )[0]


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100, with calibration metrics."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    index = VectorIndex.build(vectors)
    calibration = index.calibrate(queries, k=10)
    neighbours = index.search(queries, k=10, visits=calibration.visits)
    return neighbours.withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "calibrated_recall": lit(calibration.recall),
        }
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = group_near_duplicates(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_model_path(tokenizer_dir),
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the digest of its deduplicated text."""
    cleaned = drop_duplicate_lines(
        read_table(spark, data_dir, "documents"), min_length=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is kept."""
    schema = read_table(spark, data_dir, "documents").select("doc_id", "text").schema
    groups = deduplicate_once(
        spark, dataset_path(data_dir, "documents"), schema
    ).groups()
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language count, with a quarter held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model, with a seventh held out from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    model = train_class_model(documents.filter(~col("held_out")))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    sized_docs = materialize(
        with_size_and_sampling_hash(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size", "draw"
        )
    )
    return (
        plan_standard_mix(sized_docs)
        .assign(sized_docs)
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with a fifth of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(5, 0).alias("held_out")
    )
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return score_toxicity(documents, labels).select(
        "doc_id", "held_out", "score", "predicted"
    )
