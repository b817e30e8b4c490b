"""Corpus operators against brute-force versions, on small made-up texts with awkward rows."""

import math
import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm import article_text, jaccard, language_model, mixing, near_vectors, packing, quality, repeats, sharding, vector_search
from snapdiff.llm.components import components
from snapdiff.llm.tokens import VOCABULARY, tokenizer_dir
from snapdiff.llm.words import with_word_count


def words_of(text, lower=True):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and odd white space."""
    draw = np.random.default_rng(4)
    word = lambda: "w" + str(int(draw.zipf(1.4)) % 400)
    passage = " ".join(word() for _ in range(60))
    long = [word() for _ in range(3000)]
    out = [None, "", "  \n\t ", "one", "ONE", "a b c", "A  b\x0bc", "é x y", "same words here now and then", "same words here now and then",
           " ".join(long), " ".join(long[:1500] + ["changed"] + long[1501:])]
    for _ in range(40):
        own = [word() for _ in range(int(draw.integers(5, 120)))]
        out.append(" ".join(own))
        out.append(" ".join(own[:-1] + ["end"]))
        out.append(" ".join(own) + "\n" + passage)
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # extra columns whose names clash with results
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in texts],
                                 "doc_id long, text string, source string, score string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_shards_are_even_and_do_not_depend_on_partitions(docs, empty):
    rows = docs.select("doc_id", "source", F.lit(9).alias("shard"))
    found = sharding.shard_rows(rows, ["doc_id"], 7, seed=2).toPandas()
    again = sharding.shard_rows(rows.repartition(2), ["doc_id"], 7, seed=2).toPandas()
    assert found.set_index("doc_id").sort_index().equals(again.set_index("doc_id").sort_index())
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(found) == docs.count()
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard").slot)
    assert sharding.shard_rows(empty, ["doc_id"], 7).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1000])
def test_the_permutation_reaches_every_place_once(total):
    assert sorted(sharding.permute(np.arange(total), total, 3)) == list(range(total))


def test_language_model_scores(docs, empty, texts):
    found = language_model.score_texts(docs, "text", F.col("doc_id") % 5 != 0).toPandas().set_index("doc_id")
    tokens = {i: [*words_of(t), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    pairs, states = Counter(), Counter()
    for i, ws in tokens.items():
        if i % 5:
            before = ["start", *ws[:-1]]
            pairs.update(zip(before, ws))
            states.update(before)
    root = lambda w: (counts[w] + 1) / (total + distinct + 1)
    prior = language_model.PRIOR
    for i, ws in tokens.items():
        row = found.loc[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(row.base_score, sum(math.log10(root(w)) for w in ws), abs_tol=1e-6)
        expected = sum(math.log10((pairs[v, w] + prior * root(w)) / (states[v] + prior)) for v, w in zip(["start", *ws[:-1]], ws))
        assert math.isclose(row.score, expected, abs_tol=1e-6)
    assert language_model.score_texts(empty, "text", F.lit(True)).count() == 0


@pytest.mark.parametrize("frequent, tile", [(500, 2048), (2, 3)])
def test_similar_texts(docs, empty, texts, frequent, tile, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", tile)
    sets = {i: frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if (w := words_of(t)) else frozenset() for i, t in texts}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and label[a] < label[b] and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    found = jaccard.similar_groups(docs, "doc_id", "text", frequent=frequent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}
    assert jaccard.similar_groups(empty, "doc_id", "text").count() == 0


def test_repeated_passages(docs, empty, texts):
    size = repeats.WINDOW
    own = {i: words_of(t, lower=False) for i, t in texts}
    seen = Counter(tuple(w[k : k + size]) for w in own.values() for k in range(len(w) - size + 1))
    found = {r.doc_id: r for r in repeats.without_repeats(docs, "text").collect()}
    removed = 0
    for i, w in own.items():
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        assert b" ".join(found[i].text.encode().split()) == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert gone or found[i].text == (dict(texts)[i] or "")
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        removed += len(gone)
    assert removed > 1000
    assert repeats.without_repeats(empty, "text").count() == 0


def test_line_breaks_stay_around_repeated_passages(spark, scratch):
    passage = "\n".join(f"w{i}" for i in range(40))  # made up, like the texts around it
    texts = ["\tdef f():\n\n\t\treturn 1\n", f"one\n\n{passage}\n\n  two é\n", f"{passage}\tthree", " \n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = repeats.without_repeats(spark.read.parquet(f"{scratch}/documents.parquet"), "text").collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "one\n\n\n\n  two é\n", 2: "\tthree", 3: " \n"}
    digests = {r.doc_id: r.kept_sha256 for r in repeats.deduplicated_documents(spark, scratch).collect()}
    assert digests == {i: sha256(text.encode()).hexdigest() for i, text in enumerate(["def f(): return 1", "one two é", "three", ""])}


@pytest.mark.parametrize("targets", [None, {"s0": 0.6, "s1": 0.3}])
def test_packing_keeps_every_token_once(docs, empty, texts, targets):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    vocabulary = os.path.join(tokenizer_dir(), VOCABULARY)
    found = packing.pack(docs, "text", "source", vocabulary, targets, length=256).toPandas()
    for i, part in found.sort_values("start").groupby("doc_id"):
        expected = [*tokenizer.encode(dict(texts)[i] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(part.ids), "<u4").tolist() == expected
        assert part.start.tolist() == [0, *part.length.cumsum()[:-1]] and (part.doc_tokens == len(expected)).all()
    assert found.doc_id.nunique() == len(texts)
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 256
    assert packing.pack(empty, "text", "source", vocabulary, targets).count() == 0


def test_mixture_meets_shares_and_reads_no_leaf_too_often(docs, empty):
    sized = with_word_count(docs, "text", "n").withColumn("half", (F.col("doc_id") % 2).cast("string"))
    shares = {"half": {"0": 0.7}}
    found = mixing.mix(sized, "n", ("half", "source"), shares, budget=3000.0).toPandas()
    tokens = found.groupby("half").n.sum()
    assert abs(tokens.sum() - 3000) < 600 and abs(tokens["0"] / tokens.sum() - 0.7) < 0.1
    everything = mixing.mix(sized, "n", ("half", "source"), shares, budget=1e9, epochs=2)
    assert everything.groupBy("doc_id").count().where("count <> 2").count() == 0
    assert mixing.mix(sized.where("false"), "n", ("half", "source"), shares).count() == 0


def test_budget_left_by_one_child_goes_to_its_siblings():
    assert np.allclose(mixing.fill_budget(np.array([0.5, 0.3, 0.2]), np.array([10.0, 100.0, 100.0]), 100.0), [10.0, 54.0, 36.0])


def test_quality_is_learnt_from_statistics(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = quality.rated_documents(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    assert quality.rated_documents(spark, f"{data_root}/sf0.1").count() == docs.count()


def test_quality_without_labels(docs, spark):
    none = spark.createDataFrame([], "key long, label int")
    assert {r.score for r in quality.quality_scores(docs, "doc_id", "text", none).collect()} == {0.5}


# A made-up page with the parts that usually surround an article.
PAGE = """<!doctype html><html><head><title>t</title><script>var a="<p>no</p>"</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">Cookies</div>
<div class="content c{n}"><h1>Tea &amp; milk</h1><p>First   part<p>Second <b>part</b><br>goes on<div class="comments"><p>Nice!</p></div></div>
<aside>More</aside><form><p>Name</p></form><footer>&copy; us</footer></body>"""


def test_main_text_of_pages(spark):
    pages = [(i, "http://a.example/x", PAGE.replace("{n}", str(i)), "kept") for i in range(3)]
    pages += [(7, None, None, None), (8, "not a url", "", None), (9, "http://b.example/", "plain < text", None), (10, "http://c.example", "<div " * 5000, None)]
    found = {r.page_id: r.text for r in article_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, text string"), "url", "html").collect()}
    assert found == dict.fromkeys(range(3), "Tea & milk\n\nFirst part\n\nSecond part goes on") | {7: "", 8: "", 9: "plain < text", 10: ""}


def own_text(html):
    return article_text.text_in(article_text.read_page(html), None)


@pytest.mark.parametrize("attributes", ['data-x="' + "a > b " * 2000 + '"', " ".join(f'data-{i}="<p>{i}</p>"' for i in range(200))])
@pytest.mark.parametrize("tag", ["script", "iframe", "svg"])
def test_long_attributes_do_not_reach_the_text(tag, attributes):
    assert own_text(f"<article><p>Before<{tag} {attributes}>var a = 1</{tag}><p {attributes}>After</article>") == "Before\n\nAfter"


def test_unclosed_quotes_end_at_the_next_bracket():
    assert own_text("<article><p title=\"a>One<p>It's two</article>") == "One\n\nIt's two"
    assert own_text("<p a='\"><b \"'>" * 50_000 + "<p>end").endswith("end")


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><article>{}</article><div class="sidebar"><p>Menu</div></div>',
    '<div class="sidebar"><article>{}</article></div><div class="related"><p>Other</div>',
    '<div class="content"><div class="elementor-widget">{}</div></div>',
    '<div class="page"><div class="widget">{}</div><div class="widget"><p>Other</div></div>',
    '<article><header class="entry-header header">{}</header></article><div id="comments"><article><p>' + "Nice! " * 30 + "</article></div>",
])
def test_names_do_not_exclude_the_article(page):
    parts = ["Tea and milk", "How to pour one into the other, and when it is better not to."]  # made up
    assert own_text("<body>" + page.format(f"<h1>{parts[0]}</h1><p>{parts[1]}</p>")) == "\n\n".join(parts)


def test_a_name_that_most_text_has_excludes_nothing():
    parts = [f"Part {i} of a page whose blocks all have one name." for i in range(4)]
    assert own_text("<article>" + "".join(f'<div class="widget"><p>{part}</div>' for part in parts) + "</article>") == "\n\n".join(parts)


@pytest.mark.parametrize("outer", ["article", "main", 'div class="content"'])
def test_titles_and_leads_beside_the_body_are_kept(outer):
    body = "A long body, much longer than what stands before it. " * 5  # made up
    html = f"<body><nav><a href=/>Home</a></nav><{outer}><h1><a href=/x>Title</a></h1><p>Lead</p><div class=body><p>{body}</div><p>End</{outer.split()[0]}>"
    page = article_text.read_page(html)
    for path in (None, page.paths[page.tags.index("div", page.tags.index("h1"))]):
        assert article_text.text_in(page, path) == "\n\n".join(["Title", "Lead", body.strip(), "End"])
    assert own_text(f"<body><nav>Menu</nav><main><h1>Title</h1><article><p>{body}</article></main>") == "Title\n\n" + body.strip()
    assert own_text(f"<body><nav>Menu</nav><h1>Title</h1><article><p>{body}</article>") == "Title\n\n" + body.strip()


def test_the_host_corrects_a_page_that_chose_wrongly(spark):
    # Made-up pages of one site: on the last, a reader's long letter stands in an article of its own.
    page = '<body><div class="story n{}"><h1>Title</h1><p>{}</p></div><section class="letters">{}</section></body>'
    story, letter = "A story about tea that is told at some length. ", "<article><p>" + "I have read this and disagree. " * 40 + "</article>"
    pages = [(i, "http://a.example/x", page.format(i, story * 9, "")) for i in range(5)]
    pages += [(9, "http://A.example/y", page.format(9, story, letter)), (10, "http://b.example/", page.format(9, story, letter)),
              (11, "http://a.example/z", "<body><main><p>Another layout</p></main></body>")]
    found = {r.page_id: r.text for r in article_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), "url", "html").collect()}
    assert found[9] == "Title\n\n" + story.strip() and found[0] == "Title\n\n" + (story * 9).strip()
    assert "disagree" in found[10] and found[11] == "Another layout"


def test_the_vote_reaches_any_depth(spark):
    wrap = lambda inner: "<body>" + "<div class=a>" * 90 + inner + "</div>" * 90
    page = article_text.read_page(wrap("<div class=story><p>" + "Deep text. " * 9 + "</div>"))
    assert page.paths[page.tags.index("p")] and len(set(page.paths)) == len(page.paths)


def test_windows_hold_the_wanted_proportions():
    import pandas as pd

    rows = pd.DataFrame([("a", i, 0, 90) for i in range(100)] + [("b", 1000 + i, 0, 10) for i in range(100)], columns=["queue", "row", "start", "length"])
    pieces = pd.DataFrame(packing.fill_sequences(rows, 0, 500, 16), columns=["sequence", "offset", "row", "start", "length"])
    share = pieces[pieces.row >= 1000].groupby("sequence").length.sum()
    assert pieces.length.sum() == 10_000 and pieces.groupby("sequence").length.sum().tolist() == [500] * 20
    assert len(share) == 20 and share.sub(50).abs().max() <= 34


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: tight groups, single ones and unusable ones."""
    draw = np.random.default_rng(1)
    groups = np.repeat(draw.normal(size=(30, 16)), 10, axis=0) + draw.normal(size=(300, 16)) * 0.05
    rows = [(i, x.tolist(), i // 10 % 4) for i, x in enumerate(groups)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None, *[1.0] * 15], 1), (904, rows[0][1], None)]
    return groups, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_near_vectors(vectors):
    x, frame = vectors
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(300) // 10 % 4
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    found = near_vectors.near_groups(frame, "vec_id", "embedding", "label").toPandas().set_index("vec_id").sort_index()
    assert found.n_links[:300].tolist() == linked.sum(1).tolist()
    assert found.component_id[:300].tolist() == near_vectors.stars(linked).tolist()
    assert (found.n_links[300:] == 0).all() and found.kept[300:].all() and len(found) == 305
    assert near_vectors.near_groups(frame.where("false"), "vec_id", "embedding", "label").count() == 0


def test_passes_find_near_pairs_of_large_labels():
    draw, n, pairs = np.random.default_rng(2), 100_000, 4000
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    x = unit(unit(draw.normal(size=64)) + unit(draw.normal(size=(n, 64))))  # a mean cosine of 0.5
    aside = draw.normal(size=(pairs, 64))
    aside = unit(aside - (aside * x[:pairs]).sum(1, keepdims=True) * x[:pairs])
    x[-pairs:] = 0.98 * x[:pairs] + math.sqrt(1 - 0.98**2) * aside
    found = np.zeros(pairs, bool)
    for turn in range(near_vectors.passes_for(n)):
        at = np.argsort(np.argsort(near_vectors.sort_keys(x, turn), kind="stable"))
        low, high = np.sort([at[:pairs], at[-pairs:]], axis=0)
        runs = high // near_vectors.RUN - low // near_vectors.RUN
        found |= (runs == 0) | (runs == 1) & (high % near_vectors.RUN < near_vectors.OVERLAP)
    assert found.mean() > 0.997  # 12 passes find 0.988


def test_copies_of_vectors_link_like_any_others(spark):
    draw = np.random.default_rng(8)
    x = np.repeat(draw.normal(size=(6, 12)), [400, 1, 1, 30, 2, 1], axis=0)
    x[400] = x[0] + 0.01  # near the 400 copies
    x = x.astype(np.float32).astype(float)
    rows = [(i, [float(value) for value in vector], "a") for i, vector in enumerate(x)]
    rows += [(1000, [1.0, 2.0], "a"), (1001, [1.0, 2.0], "a"), (1002, [1.0, 2.0], None)]  # of another length
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & ~np.eye(len(x), dtype=bool)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found = near_vectors.near_groups(frame, "vec_id", "embedding", "label").toPandas().set_index("vec_id").sort_index()
    assert found.n_links.tolist() == [*linked.sum(1), 1, 1, 0]
    assert found.component_id.tolist() == [*near_vectors.stars(linked), 1000, 1000, 1002]


def test_nearest_vectors(vectors):
    x, frame = vectors
    x = x.astype(np.float32).astype(float)
    found = vector_search.nearest(frame.where("vec_id <> 904"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 5).toPandas()
    hits = 0
    for q, part in found.sort_values("rank").groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:5]) & set(part.vec_id))
        assert np.allclose(part.score, score[part.vec_id]) and part["rank"].tolist() == [1, 2, 3, 4, 5]
    assert found.query_id.nunique() == 15 and hits >= 0.9 * 75
    assert vector_search.nearest(frame.where("false"), "vec_id", "embedding", F.lit(True), 5).count() == 0


def test_nearest_vectors_among_copies(spark):
    draw = np.random.default_rng(5)
    x = np.repeat(draw.normal(size=(203, 12)), [400, 300, 30, *[1] * 200], axis=0)[draw.permutation(930)]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, "vec_id", "embedding", F.col("vec_id") % 10 == 0, 20).toPandas()
    hits = 0
    for q, part in found.sort_values("rank").groupby("query_id"):
        score = np.round(x @ x[q], 12)
        score[q] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:20]) & set(part.vec_id))  # ties go to the smaller key
    assert found.query_id.nunique() == 93 and hits >= 0.98 * 93 * 20


@pytest.mark.parametrize("longest", [1e4, 1e30])
def test_long_vectors_do_not_blur_the_others(spark, longest):
    x = np.random.default_rng(6).normal(size=(1500, 12))
    x[:30] *= longest
    x = x.astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, "vec_id", "embedding", F.col("vec_id") % 10 == 0, 40).toPandas()
    hits = 0
    for q, part in found.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:40]) & set(part.vec_id))
    assert found.query_id.nunique() == 150 and hits >= 0.98 * 150 * 40


def test_vectors_meet_only_others_of_their_length(spark):
    draw = np.random.default_rng(8)
    x = {i: draw.normal(size=[4, 7, 9][i % 3] if i else 2).astype(np.float32).astype(float) for i in range(60)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, "vec_id", "embedding", F.lit(True), 3).collect()
    best = {q: sorted((i for i in x if i != q and len(x[i]) == len(x[q])), key=lambda i: -(x[i] @ x[q]))[:3] for q in x}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(q, k, i) for q in x for k, i in enumerate(best[q], 1)}


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (-3, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100) | dict.fromkeys((-3, 200), -3)
