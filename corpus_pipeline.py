"""Corpus preprocessing pipeline: filter by language, deduplicate, mix sources and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All but the last return input rows
unchanged, with all their columns. Every stage handles nulls in any column, empty and very long texts, duplicate
rows and extra columns of any name, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ticklake.llm.exact_dedup import drop_exact_duplicates
from ticklake.llm.jobs import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    read_table,
    plan_standard_mix,
    get_tokenizer_model_path,
)
from ticklake.llm.language_id import filter_by_language_share, train_language_profiles
from ticklake.llm.mixing import with_size_and_sampling_hash
from ticklake.llm.sentence_pieces import encode
from ticklake.llm.simhash import drop_near_duplicates
from ticklake.session import build_session
from ticklake.sources.files import Folder
from ticklake.sources.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled rows, and drop texts with no letters or no dominant language.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but filtered as usual.
    """
    return filter_by_language_share(docs, train_language_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Null counts as a separate source."""
    return plan_standard_mix(
        materialize(with_size_and_sampling_hash(docs).select("source", "size", "draw"))
    ).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return (
        encode(docs, get_tokenizer_model_path())
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_and_persist(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but persist each result to ``<output_dir>/<stage>`` and return the results keyed by stage name.

    Results are published atomically, and stages whose output already exists are skipped. A failed run therefore
    resumes where it stopped, and a different input needs a different ``output_dir``.
    """
    output, results = Folder(spark, output_dir), {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output / name).exists():
            staging_dir = output.scratch("_staged")
            staging_dir.write_parquet(stage(spark, docs, sf_dir))
            staging_dir.publish_as(output / name)
        results[name] = docs = spark.read.parquet((output / name).path)
    return results


def main() -> None:
    """Run or resume the pipeline from the command line, and print each stage's row count."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output_dir", help="gets one folder of Parquet files per stage")
    args = parser.parse_args()
    for name, result in run_and_persist(
        build_session(), args.data_dir, args.output_dir
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
