"""Main text of made-up sites whose noise has names of many kinds, and of malformed pages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vigil.llm import site_tree

COLUMNS = "page_id long, url string, html string, host string, place string, text string, main_text string"


def main_texts(spark, pages: list[str | None]) -> list[str]:
    rows = [(i, f"http://made.example/{i}", html, "own", "own", "own", "old") for i, html in enumerate(pages)]
    got = site_tree.main_text(spark.createDataFrame(rows, COLUMNS)).orderBy("page_id").collect()
    assert all((r.host, r.place, r.text) == ("own",) * 3 for r in got)
    return [r.main_text for r in got]


def story(i: int) -> str:
    return " ".join(random.Random(i).choices("river stone lamp winter paper garden music".split(), k=12))


@pytest.mark.parametrize("name", ["promo-unit", "gdpr-notice", "advertisement-wrapper", "left-sidebar", "reader-comments", "user-comments", "post-comments"])
def test_named_noise_goes_inside_and_beside_articles(spark, name):
    noise = f"<div class='{name}'><p>Noise {{0}}</p><article>Longer noise, number {{0}}, that says more than the story does, by far</article></div>"
    page = f"<body>{noise}<article><h1>{{1}}</h1>{noise}<p>{{1}} end</p></article>{noise}</body>"
    assert main_texts(spark, [page.format(i, story(i)) for i in range(3)]) == [f"{story(i)} {story(i)} end" for i in range(3)]


def test_repeated_text_under_unknown_names_goes_inside_and_beside_articles(spark):
    noise = "<div class='qx7'>Read our rules</div>"
    page = f"<body>{noise}<article><h1>{{0}}</h1><div class='zz'>We value you</div><div class='entry'><p>{{0}} end</p></div></article>{noise}</body>"
    assert main_texts(spark, [page.format(story(i)) for i in range(12)]) == [f"{story(i)} {story(i)} end" for i in range(12)]


def test_forms_go_and_comments_never_replace_a_short_story(spark):
    form = "<form>Comment on story {0} <label>Your mail</label></form>"
    comment = "<section id='comments'><article>A reader's comment {0} that is much longer than the story</article></section>"
    pages = [f"<article><p>Short {i}</p>{form.format(i)}</article>{comment.format(i)}" for i in range(3)]
    pages += [f"<div class='story'>Short {i}</div>{form.format(i)}{comment.format(i)}" for i in range(3, 6)]
    assert main_texts(spark, pages) == [f"Short {i}" for i in range(6)]


def test_copies_of_a_page_do_not_make_it_noise(spark):
    page = "<body><nav>Menu</nav><article><h1>Title</h1><p>Story</p></article></body>"
    assert main_texts(spark, [page] * 60) == ["Title Story"] * 60


def test_malformed_pages_stop_nothing(spark):
    rng = random.Random(2)
    parts = ["<![foo[ x ]]>", "<![if IE]>", "<![CDATA[ y ]]>", "<!", "<!-", "<?php", "</", "<", ">", "&#0;", "&#xD800;", "&#99999999;", "&amp", "<p", "<div class=>", "<a b='", "\x00", "text", "<script>", "</form>", "]]>", "<!DOCTYPE", "<!ELEMENT br EMPTY>", "<![", "<!["]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000)]
    assert all(site_tree.page_blocks(html) is not None for html in made)
    assert main_texts(spark, ["<![foo[ x ]]><article>Story</article>", None, "", *made[:50]])[:3] == ["Story", "", ""]


def test_places_inside_articles_are_judged_and_long_pages_are_whole(spark):
    pages = [f"<article><p>{story(i)}</p></article>" for i in range(5)] + ["<article>" + "<p>long</p>" * 50_000 + "</article>"]
    assert main_texts(spark, pages)[5] == " ".join(["long"] * 50_000)
    rows = spark.createDataFrame([("h", i, "/article/p", 1, i) for i in range(5)], "host string, copy int, place string, presentation int, content int")
    tree = site_tree.style_tree(rows).withColumn("entropy", F.round("entropy", 3)).collect()
    assert [tuple(r) for r in tree] == [("h", "/article/p", 5, 0.9)]
    assert site_tree.main_text(rows.limit(0).select(F.lit("").alias("url"), F.lit("").alias("html"))).collect() == []
