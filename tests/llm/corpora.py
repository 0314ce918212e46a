"""Small test corpora. All languages, texts and labels are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import to_records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": ["th", "en", "sk", "or", "ing", "wh", "ed"],
    "south": ["ción", "la", "que", "ñ", "os", "ado", "rr"],
    "east": ["ст", "ов", "ни", "щ", "ая", "ко", "ть"],
}

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_",
        "key",
        "lookup_key",
        "locator",
        "dropped",
        "lines",
        "document",
        "share",
        "copy",
        "own",
        "rare",
    ),
    *(
        "count",
        "word",
        "words",
        "first",
        "digest",
        "capture",
        "labels",
        "vector",
        "leaf",
        "toxic",
        "common",
    ),
    *("_metadata", "_place", "a.b", "c`d e"),
)


def generate_text(seed: int, num_words: int = 60, lang: str = "north") -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` rows."""
    defaults = {"lang": "north", "source": "web"}
    return pa.Table.from_pylist(
        [defaults | dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Build regular documents plus edge cases: nulls in every column, empty and very long texts, duplicate rows and ids."""
    footer = "\nAll Rights Reserved"
    languages = list(SYLLABLES)
    regular_rows = [
        (
            n,
            generate_text(n, lang=languages[n % 3]) + footer * (n % 2),
            languages[n % 3],
            f"site{n % 4}",
        )
        for n in range(30)
    ]
    long_text = "\n".join(generate_text(n, 200) for n in range(300))
    return [
        *regular_rows,
        *[regular_rows[1]] * 2,
        (3, generate_text(100) + footer.upper() * 2, "north", "site0"),
        (None, generate_text(101) + footer, "north", "site1"),
        (None, generate_text(102), None, None),
        (None, None, None, None),
        (-5, regular_rows[4][1], None, "site1"),
        (2**62, regular_rows[4][1], "south", None),
        (40, None, "south", "silent"),
        (41, "", "north", "silent"),
        (42, " \t\r\n\x0b\x0c", "north", ""),
        (43, "12 34 -- 5.6 %", "east", "site2"),
        (
            44,
            "Éa\x00b c\x1cd \N{GRINNING FACE} 漢字 \N{LOWER ONE EIGHTH BLOCK}x <s>",
            "north",
            "é",
        ),
        (45, long_text, "north", "site3"),
        (46, long_text + " en", "north", "site3"),
        (47, "en" * 40_000, "north", "site0"),
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, plus columns whose names differ from an operator's output columns only by case."""
    names = [*CONFLICTING_COLUMNS, *map(str.upper, output_columns)]
    return df.select("*", *[lit(f"my {name}").alias(name) for name in names])


def assert_conflicting_columns_preserved(result_df: DataFrame) -> list[dict]:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged and no names collide. Return the rows without those columns."""
    rows = to_records(result_df)
    assert max(Counter(name.lower() for name in result_df.columns).values()) == 1
    assert all(
        row.pop(name) == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows
