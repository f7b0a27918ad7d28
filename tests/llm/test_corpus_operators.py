"""Each corpus operator on small rows, against brute force, a round trip or
held-out accuracy.  All texts and addresses are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketcast.llm import (
    components, fingerprints, html_text, language, line_dedup, mixing, near_dedup, pieces, quality,
    url_filter, vector_search,
)
from basketcast.llm.jobs import URL_RULES, piece_model_path

DOCS = "doc_id bigint, text string"


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# Line deduplication

def test_repeated_runs_are_deleted_from_later_documents(spark):
    run = "\n".join(words(i, 20) for i in range(4))
    long_line = words("line", 60)
    docs = spark.createDataFrame([
        (1, f"intro\n{run}\nend"), (2, f"other\n{run}\nshort"), (3, long_line),
        (4, f"{long_line}\nfresh"), (5, "tiny\nrepeat"), (6, "tiny\nrepeat"), (7, ""), (8, None),
        (None, "no id"), (2, f"other\n{run}\nshort")], DOCS).withColumn("lines_deleted", F.lit("x"))
    out = line_dedup.delete_repeated_lines(docs)
    got = sorted(((r.doc_id or 0), r.text, r.lines_deleted) for r in out.where("text is not null").collect())
    assert got == sorted([
        (1, f"intro\n{run}\nend", 0), (2, "other\nshort", 4), (2, "other\nshort", 4), (3, long_line, 0),
        (4, "fresh", 1), (5, "tiny\nrepeat", 0), (6, "tiny\nrepeat", 0), (7, "", 0), (0, "no id", 0)])


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    stock = [words(i, n) for i, n in enumerate([4, 9, 15, 22, 30, 55])]
    docs = [[rng.choice(stock) for _ in range(rng.randint(1, 9))] for _ in range(25)]
    places = [(d, i) for d, lines in enumerate(docs) for i in range(len(lines))]
    gone = set()
    for d, i in places:
        for e, j in places:
            n = 0
            while (e, j) < (d, i) and i + n < len(docs[d]) and j + n < len(docs[e]) and (
                    docs[d][i + n] == docs[e][j + n]):
                n += 1
            if sum(len(x.split()) for x in docs[d][i:i + n]) >= 50:
                gone |= {(d, i + k) for k in range(n)}
    frame = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in enumerate(docs)], DOCS)
    got = rows_by_id(line_dedup.delete_repeated_lines(frame))
    for d, lines in enumerate(docs):
        assert got[d].text == "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone)


# SentencePiece

TEXTS = ["", " ", "Hello  world\n tab\tend ", "日本 𐍈 é", "aaaaaaaabbbab" * 30, "<s> <0x0A> don't", None]


def test_found_copies_are_kept_without_the_plans_that_found_them(spark, capsys):
    # Made up for the test: two documents that share eight lines of one word.
    text = "\n".join("abcdefgh")
    rows = spark.createDataFrame([(1, 1, text), (2, 2, text)], "doc bigint, version bigint, text string")
    runs = line_dedup.repeated_runs(rows, min_words=5)
    assert runs.select("doc").distinct().collect() == [(2,)]
    capsys.readouterr()
    runs.explain()
    assert "Scan" in (plan := capsys.readouterr().out) and "Join" not in plan


def test_encoding_equals_the_model_library_and_decodes(spark):
    path = piece_model_path()
    library = SentencePieceProcessor(model_proto=open(path, "rb").read())
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, words("x", 500)])], DOCS)
    for r in pieces.decode_ids(pieces.encode_texts(docs, path), path).collect():
        assert r.decoded == r.text
        assert r.piece_ids == (None if r.text is None else library.encode(r.text))
    proven = pieces.encode_with_proof(docs.union(docs).withColumn("encoded", F.lit(1)), path)
    rows = proven.select("text", "encoded.*").collect()
    assert len(rows) == 2 * docs.count() and all(r.round_trip for r in rows)
    assert all(r.piece_ids == (None if r.text is None else library.encode(r.text)) for r in rows)
    assert pieces.encode_with_proof(docs.limit(0), path).count() == 0


def test_ids_are_given_out_before_a_long_text_ends():
    library = SentencePieceProcessor(model_proto=open(piece_model_path(), "rb").read())
    groups = list(pieces.PieceModel(piece_model_path()).stream("▁" + "internationalisation" * 50))
    assert len(groups) > 5
    assert [i for g in groups for i in g] == library.encode("internationalisation" * 50)


# Page text

def test_main_text_of_careless_pages():
    """Pages as people write them: an open head, one form around everything, a quote
    that is never closed, comments in containers that are called content."""
    article = f"<h1>Title here</h1><p>{words(1, 60)}.</p><p>{words(2, 60)}.</p>"
    text = f"Title here\n\n{words(1, 60)}.\n\n{words(2, 60)}."
    menu = "<nav><a href='/'>Home</a> <a href='/a'>About us</a></nav>"
    field = "<form><label>Search</label><input name=q><button>Go</button></form>"
    pages = {
        "open head": f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<article>{article}</article>",
        "no body": f"<html><head><title>T</title><div>{article}</div>{field}",
        "one form": f"<body><form method=post>{menu}<div>{article}</div><footer>Imprint</footer></form></body>",
        "open quote": f"<body>{field}<article>{article}</article><a href=\"/x>",
        "comments": f"<body><article>{article}</article><div class='comment-content'><p>{words(3, 40)}.</p></div>",
    }
    for name, page in pages.items():
        assert html_text.main_text(page, html_text.PLAIN_WEIGHTS) == text, name


def test_article_without_surroundings(spark):
    html = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
      <header><a href=x>Home</a></header><div class="cookie-notice">We use cookies here.</div>
      <div id="content"><h1>Title &amp; more</h1><p>First&nbsp;para graph
      of text, long enough to count.<p>Second <b>one</b>two.</div><aside>Related reading</aside>
      <section class="comments"><p>Nice post, I liked it a lot.</p></section>
      <form><label>Email</label></form><footer>&copy; me</footer></body>"""
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (3, "v", "<p>Just one.")],
                                  "page_id bigint, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(
        pages, html_text.fit_block_weights(pages)).collect())
    article = "Title & more\n\nFirst para graph of text, long enough to count.\n\nSecond onetwo."
    assert got == [(1, article, len(article)), (2, "", 0), (3, "", 0), (3, "Just one.", 9)]


@pytest.mark.parametrize("start", [
    "<body class='has-sidebar'>", "<body class='sidebar'>", "<div class='content with-sidebar'>",
    "<div class='content sidebar-left'>", "<article class='post related'>"])
def test_names_of_a_container_do_not_hide_its_article(start):
    text = words("article", 40)
    page = f"{start}<p>{text}</p><p>{text}</p><div class='comments'><p>Nice post.</p></div><nav>Home</nav>"
    assert html_text.main_text(page, html_text.PLAIN_WEIGHTS) == f"{text}\n\n{text}"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(5)
    for _ in range(40):
        n = 6
        terminal = rng.integers(-5, 6, n).astype(float)
        edges = [(i, j, float(rng.integers(0, 4))) for i in range(n) for j in range(i)]

        def cost(kept, terminal=terminal, edges=edges):
            return (sum(abs(c) for c, k in zip(terminal, kept, strict=True) if (c > 0) != k and c)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(terminal, edges)) == pytest.approx(best)


# Near-duplicates

def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for group in range(12):
        base = words(group, 60).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "one", "ONE", "two words", texts[0], texts[0].upper()]
    got = rows_by_id(near_dedup.group_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), DOCS), size=2))

    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    for i, s in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id) == (len(s), component[i])
        assert got[i].kept == (component[i] == i)


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_texts_in_many_partitions_are_grouped(spark, many_partitions):
    base = words("base", 100)
    texts = [base, f"{base} one", words("other", 100), f"{base} two more", f"{base} one"]
    got = rows_by_id(near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert [got[i].component_id for i in range(5)] == [0, 0, 2, 0, 0]


def test_links_among_many_texts_of_one_template(spark):
    # 800 texts of 250 shingles share 221: 79 percent.  Every text has a partner
    # far away in the table with 3 more in common: 81 percent.
    template, half = words("template", 225), 400
    texts = [f"{template} {words(f'pair {i % half}', 3)} {words(f'own {i}', 26)}" for i in range(2 * half)]
    got = rows_by_id(near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert [got[i].component_id for i in range(2 * half)] == [i % half for i in range(2 * half)]


def test_parities_differ_no_more_than_the_sets():
    rng = np.random.default_rng(3)
    for n in (1, 30, 400, 5000):
        a = np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64))
        b = np.union1d(a[n // 5:], rng.integers(0, 1 << 62, n // 6, dtype=np.uint64))
        unlike = np.bitwise_count(near_dedup.parities(a) ^ near_dedup.parities(b)).sum()
        assert (n < 2) or 0 < unlike <= len(np.setxor1d(a, b))
    assert not near_dedup.parities(np.array([], dtype=np.uint64)).any()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# Source mix

def test_raked_totals_meet_the_targets(spark):
    cells = spark.createDataFrame(
        [(s, x, t, 1000 * (1 + i)) for i, (s, x, t) in enumerate(
            (s, x, t) for s in "ab" for x in ("en", "fr") for t in ("prose", "legal"))],
        "source string, lang string, topic string, tokens bigint")
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "fr": 0.4},
              "topic": {"prose": 0.5, "legal": 0.5}}
    targets = {m: spark.createDataFrame(list(v.items()), f"{m} string, {m}_target double")
               for m, v in shares.items()}
    got = mixing.rake(cells, targets, 0.4, rounds=12).toPandas()
    got["weight"] = got["tokens"] * got["probability"]
    assert got["probability"].between(0, 1).all()
    for margin, wanted in shares.items():
        found = got.groupby(margin)["weight"].sum() / (0.4 * got["tokens"].sum())
        assert found.to_dict() == pytest.approx(wanted, abs=0.01)


def test_mix_lifts_small_sources_and_keeps_columns(spark):
    rows = [(i, f"{words(i, 20)}", "en", "big" if i % 10 else "small", i) for i in range(2000)]
    rows += [(5000, None, None, None, 0), (5001, " ", "en", "big", 0), (5002, "a few words", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, tokens bigint")
    mixed = mixing.sample_mix(docs)
    assert mixed.columns == docs.columns
    kept = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert kept["small"] / 200 > kept["big"] / 1800
    assert mixed.where("doc_id in (5000, 5001)").count() == 0
    assert mixed.count() == mixing.sample_mix(docs.repartition(5)).count()


# Fingerprints

def test_fingerprints_match_a_plain_winnowing(spark):
    texts = {3: words("a", 40), 2: words("b", 9) + " " + words("a", 40), 1: "é" * 7, 0: None, 7: "x " * 30}
    got = rows_by_id(fingerprints.fingerprint_documents(spark.createDataFrame(list(texts.items()), DOCS)))
    order = sorted(texts, reverse=True)
    for place, i in enumerate(order):
        text, after = texts[i] or "", texts[order[(place + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    # Hashes grow apart in value but each window keeps one: positions lie close.
    for r in got.values():
        at = [int(x.split("@")[1]) for x in r.fingerprint.split()]
        assert at == sorted(set(at))
        assert all(b - a <= fingerprints.WINDOW for a, b in zip(at, at[1:], strict=False))
    assert got[3].near_next > 0.5  # the next text holds all of this one
    repeats = [int(x.split("@")[1]) for x in got[7].fingerprint.split()]
    assert repeats[0] == fingerprints.WINDOW - 1  # the rightmost of equal hashes


# Language

def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.fit_language(docs.where("doc_id % 4 != 2"), max_rows=150)
    held = language.predict_language(docs.where("doc_id % 4 = 2"), model)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "x² ½ ①"[1:])], DOCS)
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, model).collect()} == {("und", 0.0)}


def test_language_without_training_rows(spark):
    empty = spark.createDataFrame([], DOCS + ", lang string")
    model = language.fit_language(empty)
    one = language.predict_language(spark.createDataFrame([(1, "text")], DOCS), model).first()
    assert (one.lang_pred, one.score) == ("und", 0.0)


# Addresses

def test_rules_and_classifier(spark):
    urls = {
        1: ("HTTP://A.Example.ORG/en/128?q", "a.example.org", "/en/128", "example.org/en/1", "block"),
        2: ("https://x.org/a#b", "x.org", "/a", "org/", "allow"),
        3: ("https://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        4: ("https://www.online-casino.net/win", "www.online-casino.net", "/win", None, "block"),
        5: ("https://garden.net/en/7", "garden.net", "/en/7", None, "allow"),
        6: ("no scheme.org/", "", "", None, None), 7: (None, "", "", None, None),
        8: ("https://x.org", "x.org", "", None, None),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id bigint, url string")
    model = url_filter.fit_url_model(url_filter.example_urls(spark))
    got = rows_by_id(url_filter.judge_urls(pages, model, URL_RULES), "page_id")
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ("allow", "block") if verdict is None else got[i].verdict == verdict


# Quality

def test_quality_held_out(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).select(
        "doc_id", F.col("quality").alias("label"))
    net = quality.fit_quality(docs, labels.where("doc_id % 5 != 0"), max_rows=1500)
    held = quality.score_quality(docs.where("doc_id % 5 = 0"), net).join(labels, "doc_id")
    right = (F.col("score") >= quality.KEEP_FROM) == (F.col("label") == 1)
    assert held.agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_quality_of_odd_texts():
    net = quality.fit_network(["a b c"] * 4 + ["!!!!"] * 4, [1] * 4 + [0] * 4, epochs=2)
    scores = quality.score_texts(net, [None, "", "x" * 100_000])
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality.score_texts(quality.fit_network([], []), ["any"]) == [0.5]


# Vector search

def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.integers(-200, 200, (300, 8))
    v[100:180] = v[100]
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, v array<bigint>")
    frame = frame.union(spark.createDataFrame([(900, None), (None, [1] * 8), (950, [1, 2])], frame.schema))
    got = vector_search.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    assert len(got) == 6 * 5
    for r in got:
        scores = sorted((-int(v[r.query_id] @ v[j]), j) for j in range(300) if j != r.query_id)
        assert scores[r.rank - 1] == (-r.score, r.vec_id)
