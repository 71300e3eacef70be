"""Property tests: column rules agree with plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import raw_df, rows_of
from repopulse.functions.dates import parse_yyyymmdd
from repopulse.functions.rules import contributor_type, is_decimal_id, repo_label
from repopulse.operators import repos
from repopulse.operators.staging import stage_events

ALPHABET = "abotBOTdepnrvgihuc-[]_%/ 0123456789."
texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)


def python_label(login: str) -> str:
    low = login.lower()
    bot = "bot" in low or low.startswith(("dependabot", "renovate", "github-actions"))
    return "bot" if bot else "human"


@settings(max_examples=15, deadline=None)
@given(texts)
def test_bot_rule_matches_python(spark, logins):
    df = spark.createDataFrame([(s,) for s in logins], "s string")
    got = [r[0] for r in df.select(contributor_type("s")).collect()]
    assert got == [python_label(s) for s in logins]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_labels_match_python(spark, names):
    df = spark.createDataFrame([(s,) for s in names], "s string")
    got = [r[0] for r in df.select(repo_label("s")).collect()]
    assert got == [s.replace("owner/", "")[:20] for s in names]


def python_day(text: str):
    if len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


day_texts = st.lists(st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.text(alphabet="0123456789- ", min_size=0, max_size=10)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(day_texts)
def test_day_text_matches_python(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "s string")
    got = [r[0] for r in df.select(parse_yyyymmdd("s")).collect()]
    assert got == [python_day(s) for s in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- a", max_size=21), min_size=1, max_size=40))
def test_decimal_id_matches_python(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "s string")
    got = [r[0] for r in df.select(is_decimal_id("s")).collect()]
    assert got == [s.isdigit() and s.isascii() and int(s) < 2 ** 63 for s in values]


event = st.tuples(
    st.sampled_from(["1", "01", "2", "3", None]),
    st.sampled_from(["PushEvent", "ForkEvent", "IssuesEvent", "PullRequestEvent", "CreateEvent", None]),
    st.sampled_from(["ann", "Ann", "dependabot[bot]", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["o/a", "o/b", None]),
    st.sampled_from([10, 11, None]),
    st.integers(min_value=1, max_value=20).map(lambda d: dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(event, min_size=1, max_size=60), st.randoms(use_true_random=False))
def test_report_ignores_repeats_and_order(spark, rows, rnd):
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    as_of = dt.date(2024, 1, 31)

    def report(data):
        mart = repos.most_active_repos(stage_events(raw_df(spark, data), as_of), threshold=2)
        return rows_of(mart.drop("computed_at"))

    assert report(rows) == report(shuffled)
