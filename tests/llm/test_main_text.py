"""Main text of pages: the scan against brute force, made-up pages with traps, and labelled pages."""

from __future__ import annotations

import html
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from repopulse.llm.jobs import main_text_job
from repopulse.llm.main_text import best_stretch, extract_main_text, main_text, train_tag_weights

WORDS = "one two three four five six seven eight nine ten"
WEIGHTS = {"p": -0.01, "/p": -0.01, "div": -2.0, "/div": -2.0, "body": -9.0, "/body": -9.0}


def test_scan_equals_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-2.0, -0.5, 0.0, 1.0, 3.0]) for _ in range(rng.randint(0, 12))]
        sums = [(sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        first, last = best_stretch(scores)
        assert sum(scores[first:last]) == max([s for s, *_ in sums if s > 0], default=0)


# Made-up pages: the text that must come out is in capitals.
@pytest.mark.parametrize("page,text", [
    ("", ""), ("<p></p>", ""), ("NO MARKUP AT ALL", "NO MARKUP AT ALL"),
    (f"<nav>{WORDS}</nav><p>THE  TEXT\n GOES</p><p>ON</p><footer>{WORDS}</footer>", "THE TEXT GOES ON"),
    (f"<script>var t='</p>{WORDS}'</script><p>A &amp; B</p><style>p{{}}</style><!-- {WORDS} --><p>C&lt;D</p>", "A & B C<D"),
    (f"<p>HE<b>AD</b><br>LINE</p><div class='x ad'>{WORDS}</div><p>AND REST</p>", "HEAD LINE AND REST"),
    (f"<article><p>BODY OF IT</p><section id=comments>{WORDS}</section></article>", "BODY OF IT"),
    (f"<body class='has-sidebar'><header>{WORDS}</header><article><header>TITLE</header>TEXT</article></body>", "TITLE TEXT"),
    (f"<div class='cookie'><p>THE WHOLE ARTICLE, WORD FOR WORD, STANDS IN A BADLY NAMED FRAME</p></div><p class=notice>{WORDS[:3]}</p>",
     "THE WHOLE ARTICLE, WORD FOR WORD, STANDS IN A BADLY NAMED FRAME"),
    ("<div class=ad>NEVER CLOSED, SO NOT APART", "NEVER CLOSED, SO NOT APART"),
    (f"<p>CUT OFF<script>{WORDS}", "CUT OFF"), ("<p>1 < 2 AND <3</p>", "1 < 2 AND <3"),
])
def test_made_up_pages(page, text):
    assert main_text(page, WEIGHTS) == text


def test_long_and_hostile_pages_take_linear_time():
    for part in ("<a ", "<div class=ad>", "<!--", "<p>word ", '<a href="', "</div>", "<script>"):
        main_text(part * 200_000, WEIGHTS)


def test_labelled_pages_come_back_whole(spark, sf01):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for r in main_text_job(spark, sf01).collect():
        inner = re.search("<article>(.*)</article>", pages[r["page_id"]], re.S)[1]
        assert r["text"] == " ".join(html.unescape(re.sub("<[^>]+>", " ", inner)).split())
        assert r["n_chars"] == len(r["text"])


def test_weights_carry_over_to_pages_without_labels(spark, sf01):
    """Learnt on some pages, used on the others after their article tags are gone."""
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    weights = train_tag_weights(pages.where("page_id % 2 = 0"))
    plain = F.regexp_replace("html", "(</?)article>", "$1div>")
    got = pages.where("page_id % 2 = 1").select(
        (extract_main_text(plain, weights) == extract_main_text(F.col("html"), weights)).alias("same"))
    assert got.where("same").count() == got.count() > 100


def test_pages_without_html(spark, odd_dir):
    found = main_text_job(spark, odd_dir)
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    assert found.count() == pages.count()
    assert found.where("text IS NULL OR n_chars IS NULL").count() == 0
    assert train_tag_weights(pages.where("false")) == {}
