"""Tests for the URL filter against a per-capture replay of the rule history. All addresses and credentials are made up."""

import random
import re

import pytest

from tests.builders import at
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from ticklake.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals
from ticklake.sources.files import ScratchFolder

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def make_entry(pattern, action="block", listed=0, expires=None, category="spam"):
    return (
        pattern,
        action,
        category,
        *[None if second is None else at(second) for second in (listed, expires)],
    )


def run_url_filter(spark, entries, captures):
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries, ENTRIES_SCHEMA)
    )
    return apply_url_rules(
        spark.createDataFrame(captures, CAPTURES_SCHEMA), intervals_df
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        make_entry("a.example", listed=0, expires=50),
        make_entry("HTTP://A.example./", "ALLOW", listed=10),
        make_entry("a.example", "remove", listed=20),
        *[
            make_entry("a.example", action, listed=30, expires=40)
            for action in ("remove", "block", "block", "allow")
        ],
        make_entry("b.example//x/", category=None),
        make_entry("c.example", listed=5, expires=5),
        *[
            make_entry(None),
            make_entry("not a host"),
            make_entry("d.example", None),
            make_entry("d.example", "mute"),
        ],
        make_entry("d.example", listed=None),
    ]
    expected = [
        ("a.example", "block", "spam", at(0), at(10)),
        ("a.example", "allow", "spam", at(10), at(20)),
        ("a.example", "block", "spam", at(30), at(40)),
        ("b.example/x", "block", None, at(0), None),
    ]
    assert_rows_equal(
        build_validity_intervals(
            with_conflicting_columns(spark.createDataFrame(entries, ENTRIES_SCHEMA))
        ),
        expected,
    )


def test_applies_most_specific_pattern_after_url_normalization(spark):
    entries = [
        make_entry("bad.example"),
        make_entry("ok.bad.example", "allow"),
        make_entry("ok.bad.example/ads"),
    ]
    entries += [make_entry("192.0.2.1"), make_entry("2.7"), make_entry("[2001:db8::1]")]
    verdicts = {
        "https://bad.example": "block",
        " HTTP://user:secret@WWW.Bad.Example.:8080/a?b#c ": "block",
        "bad.example:80/a": "block",
        "http://good.example@bad.example/": "block",
        "http://" + "a." * 5_000 + "bad.example" + "/b" * 5_000: "block",
        "//ok.bad.example/news": "allow",
        "http://ok.bad.example//ads/1.html": "block",
        "http://ok.bad.example/ads?x": "block",
        "http://ok.bad.example/adsense": "allow",
        "http://ok.bad.example/ADS": "allow",
        "http://notbad.example/": "unlisted",
        "http://bad.example.org/bad.example?to=a@bad.example": "unlisted",
        "http://192.0.2.1:81/": "block",
        "http://192.0.2.7/": "unlisted",
        "http://[2001:DB8::1]:81/a": "block",
        "http:///path": "invalid_url",
        "mailto:someone@bad.example": "invalid_url",
        "no address": "invalid_url",
        "": "invalid_url",
        None: "invalid_url",
    }
    assert (
        dict(
            to_sorted_tuples(
                run_url_filter(spark, entries, [(url, at(1)) for url in verdicts]),
                "url",
                "verdict",
            )
        )
        == verdicts
    )


def test_skewed_host_with_long_history_matches_rule_replay(spark, tiny_slices):
    rng = random.Random(0)
    patterns = ["www.hot.example", "hot.example/a", "hot.example", "cold.example"]
    entries = []
    for _ in range(120):
        listed = rng.randrange(5, 100)
        expires = rng.choice([None, listed + rng.randrange(4)])
        entries.append(
            make_entry(rng.choice(patterns), rng.choice(ACTIONS), listed, expires)
        )
    urls = [
        "http://www.hot.example/a/1",
        "http://hot.example/a/2",
        "http://hot.example/b",
        "http://cold.example/a",
    ]
    captures = [(rng.choice(urls), at(rng.randrange(110))) for _ in range(300)]

    def replay_rules(url, fetched_at):
        for pattern in patterns:
            history = [
                row
                for row in entries
                if row[0] == pattern and pattern in url and row[3] <= fetched_at
            ]
            latest_entry = max(
                history,
                key=lambda row: (row[3], -ACTIONS.index(row[1]), row[4] or at(999)),
                default=None,
            )
            if (
                latest_entry
                and latest_entry[1] != "remove"
                and fetched_at < (latest_entry[4] or at(999))
            ):
                return latest_entry[1], pattern, latest_entry[3]
        return "unlisted", None, None

    result_df = run_url_filter(spark, entries, captures).select(
        "url", "fetched_at", "verdict", "pattern", "valid_from"
    )
    assert_rows_equal(
        result_df, [(*capture, *replay_rules(*capture)) for capture in captures]
    )


@pytest.mark.parametrize(
    "entries, verdict", [([], "unlisted"), ([make_entry("a.example")], "block")]
)
def test_handles_undated_and_duplicate_captures_and_preserves_conflicting_columns(
    spark, entries, verdict
):
    captures_df = spark.createDataFrame(
        [("a.example", None), *[("a.example", at(0))] * 2], CAPTURES_SCHEMA
    )
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries, ENTRIES_SCHEMA)
    )
    conflicting_df = with_conflicting_columns(captures_df, "pattern", "kept")
    rows = assert_conflicting_columns_preserved(
        apply_url_rules(conflicting_df, intervals_df)
    )
    expected = [("undated", False), *[(verdict, verdict == "unlisted")] * 2]
    assert sorted((row["verdict"], row["kept"]) for row in rows) == sorted(expected)
    assert apply_url_rules(captures_df.limit(0), intervals_df).collect() == []


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    original_write = ScratchFolder.write_parquet
    monkeypatch.setattr(
        ScratchFolder,
        "write_parquet",
        lambda folder, df: df.explain() or original_write(folder, df),
    )
    run_url_filter(spark, [make_entry("a.example")], [("a.example", at(0))]).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )
