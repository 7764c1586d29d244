"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, labels and credentials below are made up for these tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import components, host_quality, language, mixing, packing, quality_cotraining, secret_scan, simhash, site_tree, staging, topk, toxicity
from vigil.llm.queries import word_pieces_path

WORDS = "river stone lamp winter paper garden music signal copper bridge window forest".split()
SCHEMA = "doc_id long, text string, source string, lang string, fp long, label string"
ODD = [(None, "a null id", None, None, 1, "x"), (900, None, None, None, 1, "x"), (901, "", "s", "en", 1, "x"), (902, " \t\n", "s", "en", 1, "x"), (902, " \t\n", "s", "en", 1, "x")]


def made_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(60, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts(40)
    texts += [texts[0], texts[0] + " river", "word " * 30_000]
    rows = [(i, t, f"s{i % 3}", "en", 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_near_duplicates_match_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    prints = [(r.doc_id, simhash.fingerprint(r.text)) for r in docs.collect()]
    group = {f: {f} for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for f in group[a]:
                    group[f] = group[a]
    least = {f: min((i for i, g in prints if g in group[f] and i is not None), default=None) for _, f in prints}
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == sorted((i, least[f]) for i, f in prints if i is not None)


def test_crowded_tiles_lose_no_link(spark):
    rng = np.random.default_rng(3)
    fps = {int(x) for x in (np.int64(1) << rng.integers(0, 60, 300)) | (np.int64(1) << rng.integers(0, 60, 300))}
    rows = spark.createDataFrame([(f,) for f in fps], "fp long")
    roots = [{tuple(r) for r in components.components(simhash.links(rows, tile_rows=n)).collect()} for n in (5, 5000)]
    assert roots[0] == roots[1] and len({root for _, root in roots[0]}) == 1


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components.components(chain).collect()} == {(i, 0) for i in range(31)} | {(50, 50), (51, 50)}
    assert components.components(chain.limit(0)).count() == 0


def test_packing_round_trip_and_bounds(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_pieces_path())
    placed = packing.packed(packing.token_pieces(docs, word_pieces_path(), keep_ids=True), group_rows=20).collect()
    held: dict = {}
    for r in placed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(held) <= packing.least_sequences(np.array([r.length for r in placed])) + 1
    text = {r.doc_id: r.text for r in docs.collect()}
    for doc_id in (0, 42, 900):
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text[doc_id] or "", add_special_tokens=False).ids, 0]


def test_top_k_matches_sorting(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(60)] + [(70, None), (71, [1.0, float("nan"), 0.0, 0.0]), (72, [1.0, 2.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r.vec_id: np.array(r.v) for r in vectors.collect()}
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()}
    expected = set()
    for q in (0, 20, 40):
        order = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == 4)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert got == expected


def test_secrets_match_a_plain_scan_and_are_redacted(spark):
    texts = ['api_key = "abcdef0123456789abcdef0123"', "x AKIA" + "Q" * 16 + " y", "PassWord:short", None, "", "İ secret=abcdefg", "tokentoken token: abc.def-1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.secret_spans(rows).collect():
        plain = [(m.start(), m.end(), rule.kind) for rule in secret_scan.RULES for m in rule.compiled().finditer(r.text or "") if m.end(rule.group) - m.start(rule.group) >= rule.least]
        assert sorted(map(tuple, r.secrets)) == sorted(plain)
    clean = [r.text for r in secret_scan.redacted(rows).orderBy("doc_id").collect()]
    assert clean[0] == '[assign]"' and clean[1] == "x [access] y" and clean[2:5] == texts[2:5]


def test_private_keys_are_redacted_whole(spark):
    # The keys are made up.
    body = ["MIIEow+IBAAK/CAQEA", "nProcq83vEjRWeJA=="]
    plain = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *body, "-----END RSA PRIVATE KEY-----"])
    locked = plain.replace("-----\nM", "-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\nM")
    keys = [plain, plain.replace("\n", "\\n"), plain.replace("\n", "\\\\r\\\\n"), plain.replace("\n", '\\n" +\n  "'), locked, locked.replace("\n", "\\n")]
    cut = [key[: key.index("-----END")] for key in (plain, keys[1], *keys[4:])]
    texts = [f'a: "{key}", b' for key in keys + cut] + [f"{cut[0]}; then {plain}; end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in secret_scan.redacted(rows).orderBy("doc_id").collect()]
    assert clean == ['a: "[private_key]", b'] * (len(texts) - 1) + ["[private_key]; then [private_key]; end"]


def test_prose_about_private_keys_stays(spark):
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    texts = [f"The file starts with {begin} and then restart the server as described below.", f"Between {begin} and {end}, lines of base64 follow; {begin}, then misunderstandings."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in secret_scan.redacted(rows).orderBy("doc_id").collect()]
    assert clean == [text.replace(begin, "[private_key]") for text in texts]


def test_token_ids_equal_the_tokenizer_in_many_scripts():
    rng = random.Random(8)
    starts = [0x20, 0x41, 0xC0, 0x120, 0x370, 0x400, 0x530, 0x5D0, 0x620, 0x915, 0x958, 0x9DC, 0xA33, 0xA59, 0xB5C, 0xE01, 0xF40, 0x1100, 0x1E00, 0x1F00, 0x3041, 0x4E00, 0xAC00, 0xFB1D, 0xFF21, 0x1D400]
    signs = [*" .,!%$&*#\n", "\u0130", "\u03a3", "\u093c", "\u0301", "ab"]
    tokens = packing.TokenBytes(word_pieces_path(), most=500)
    for _ in range(6000):
        text = "".join(rng.choice(signs) if rng.random() < 0.5 else chr(rng.choice(starts) + rng.randrange(12)) for _ in range(rng.randint(1, 14)))
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
    tokens.of("\u4e2d" * 5000)
    assert max(map(len, tokens.known)) <= 48


def test_equal_pieces_are_dealt_to_many_groups(spark):
    rows = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(700).cast("long").alias("length")).repartition(4)
    placed = packing.packed(staging.staged(rows, "equal-pieces"), group_rows=100, rounds=1)
    assert placed.groupBy(F.expr("sequence_id >> 24")).count().agg(F.max("count")).first()[0] < 200


def test_rules_match_plain_counts(docs):
    for r in host_quality.judged(docs, "source").join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set(windows)
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(covered), sum(map(len, words)))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_hosts_of_repeated_lines_are_rejected(spark):
    texts = made_texts(80, 8)
    rows = [(i, "\n".join([text, *["All rights reserved here"] * 4]) if i < 40 else text, "ab"[i // 40]) for i, text in enumerate(texts)]
    judged = host_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source").collect()
    assert all((r.n_lines, r.n_dup_lines, r.base_failed, r.host_failed) == ((5, 3, False, True) if r.host == "a" else (1, 0, False, False)) for r in judged)


def test_main_text_drops_stated_noise_and_what_a_site_repeats(spark):
    page = '<body><div class="x">Same line</div><div class="story">Story {0} &amp; more<br>end</div><nav>Menu</nav><div class="cookie-notice">Ok?</div></body>'
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20, None, None), (21, "http://other.example", "<article><h1>A  b</h1><p>c<i>d</i><p>e</article><p>outside"), (22, "http://other.example", "")]
    got = {r.page_id: r.main_text for r in site_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more end" for i in range(8)} | {20: "", 21: "A b cd e", 22: ""}


def main_texts(spark, pages: list[str]) -> list[str]:
    """The main texts of pages of one host, in their order."""
    rows = spark.createDataFrame([(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.main_text for r in site_tree.main_text(rows).orderBy("page_id").collect()]


def test_articles_survive_wrappers_that_look_like_noise(spark):
    story = "<article><header>Title</header><p>The whole story</article>"
    pages = [
        f"<html><head><title>t</title><body>{story}",
        f"<head><title>t</title>{story}",
        f"<body><form id='aspnetForm'><input>{story}<button>Go</button></form>",
        f"<body><div class='has-sidebar'>{story}<div class='sidebar'>Links</div></div>",
        f"<body><div class='row no-sidebar'>{story}</div><div class='site-footer'>Us</div>",
        f"<body><div class='widget'>Ad {story}</div>",
        f"<body>{story}<aside><article>Teaser</article></aside><template>{story}</template>",
        "<body><form><p>Title</p><div class='no-sidebar'>The whole story</div></form>",
        "<head><title>t</title>Title <b>The</b> whole story",
    ]
    assert main_texts(spark, pages) == ["Title The whole story"] * len(pages)


def test_text_beside_articles_is_judged_by_importance(spark):
    cards = "<article>Teaser one</article><article>Teaser two</article>"
    pages = [f"<div class='story'>Story {i}</div>{cards}<div class='x'>Same line</div>" for i in range(4)]
    pages += [f"<div class='intro'>Intro {i}</div><main>Text {i}</main><div class='x'>Same line</div>" for i in range(4)]
    pages += [f"<section><article>Post {i}</article><article>Reply {i}</article></section>" for i in range(4)]
    pages += ["<div class='only-here'>A story told once</div><article>Teaser</article>"]
    expected = [text.format(i) for text in ("Story {0}", "Intro {0} Text {0}", "Post {0} Reply {0}") for i in range(4)]
    assert main_texts(spark, pages) == [*expected, "A story told once Teaser"]


def test_numbered_containers_share_their_places(spark):
    page = "<div id='post-{0}' class='post p{0}'><div class='x'>Same line</div><p>Story {0}</p></div>"
    assert main_texts(spark, [page.format(i) for i in range(8, 12)]) == [f"Story {i}" for i in range(8, 12)]


def test_mix_meets_quotas_and_repeats_itself(docs):
    first, second = (sorted(map(str, mixing.mixed(docs, F.array("source")).collect())) for _ in range(2))
    assert first == second
    rows = mixing.mixed(docs, F.array("source")).collect()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        sizes[r.sources[0]] = sizes.get(r.sources[0], 0) + r["size"]
        taken[r.sources[0]] = taken.get(r.sources[0], 0) + r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    targets = mixing.quotas(sizes)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_flow_moves_shared_documents_to_the_source_in_need():
    flow = mixing.route([(("a", "b"), 10), (("a",), 10)], {"a": 10.0, "b": 10.0}, 1)
    assert flow == {(0, "b"): 10, (1, "a"): 10}


def test_classifiers_on_held_out_rows(spark):
    rows = []
    for i, text in enumerate(made_texts(300, 4)):
        bad, lang = i % 4 == 0, ("en", "fr")[i % 2]
        text = text.replace("e", "é") if lang == "fr" else text
        rows.append((i, text + (" vileword" if i % 3 == 0 else "") if not bad else "%%% ".join(text.split()), "s", lang, int(not bad), int(i % 3 == 0 and not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good int, toxic int")
    odd = spark.createDataFrame([(900, None, None, None, 1, 0), (901, "", None, None, 1, 0), (902, "123", "s", "en", 1, 0)], docs.schema)
    learn, test = docs.where("doc_id < 200"), docs.where("doc_id >= 200").unionByName(odd)
    named = {r.doc_id: r for r in language.predicted(test, language.train(learn)).collect()}
    assert all(r.lang_pred == r.lang for i, r in named.items() if i < 900)
    assert [named[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    scored = toxicity.toxicity(test, toxicity.train(learn, learn.select("doc_id", F.col("toxic").alias("label")))).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    judged = quality_cotraining.scored(test, quality_cotraining.train(docs, learn.select("doc_id", F.col("good").alias("label")))).where("doc_id < 900").collect()
    assert np.mean([r.kept == bool(r.good) for r in judged]) > 0.95


def test_rare_languages_are_learned(spark):
    rows = [(i, text, "en") for i, text in enumerate(made_texts(600, 6))]
    rows += [(1000 + i, text.translate(str.maketrans("aeiou", "åéîøü")), "xx") for i, text in enumerate(made_texts(4, 7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, sample_rows=60)
    assert model.languages == ("en", "xx")
    assert all(r.lang_pred == r.lang for r in language.predicted(docs, model).collect())


def test_language_shares_fill_the_sample():
    assert language.sample_shares(np.array([7000, 2000, 3]), 10_000).tolist() == [1, 1, 1]
    counts = np.array([9_000_000, 50_000, 300, 1])
    taken = counts * language.sample_shares(counts, 10_000)
    assert round(taken.sum()) == 10_000 and taken[1] >= 1250 and taken[2:].tolist() == [300, 1]


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.packed_documents(empty, word_pieces_path()).count() == 0
    assert mixing.mixed(empty, F.array("source")).count() == 0
    assert host_quality.judged(empty, "source").count() == 0
    assert language.predicted(empty, language.train(empty)).count() == 0
    assert toxicity.toxicity(docs, toxicity.train(docs, labels)).count() == docs.count()
    assert quality_cotraining.scored(docs, quality_cotraining.train(docs, labels)).count() == docs.count()
