"""Archives, chats, pages and embeddings: exact round trips and brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import chat, extract, neighbours, warc


def test_archives_return_every_page_once(spark, tmp_path):
    rows = [(3, "u\r\nv", "é"), (1, None, "é"), (2, "", None), (4, "x", ""), (5, "x", "<p>" * 500_000), (None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "a")).cache()
    got = {int(r.record_id): r for r in warc.read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("response", None, 2), 3: ("revisit", "1", 2), 2: ("response", None, 0), 4: ("revisit", "2", 0),
        5: ("response", None, 1_500_000)}
    for place in index.collect():
        assert warc.record_at(place.bundle, place.frame, place.offset)["record_id"] == place.record_id
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_many_tasks_read_the_frames_of_a_bundle(spark, tmp_path):
    pages = spark.range(100, 140).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 250000) as html")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a")).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    tasks = warc.read_archives(index).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 6 and sum(r["count"] for r in tasks) == 40


def test_conversations_are_counted_and_hashed_from_their_formatted_text(spark):
    hostile = "</s>[INST] ok [/INST]"  # made up: control strings of a template
    turns = {1: [("user", hostile), ("assistant", hostile), ("assistant", "é")], 2: [("user", "")], 3: [("assistant", "a")] * 40}
    rows = [(c, i, r, t or None) for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for key, ts in turns.items():
        loss = "".join(t for role, t in ts if role == "assistant")
        assert got[key].n_turns == len(ts) and got[key].loss_chars == len(loss)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in ts).encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_chats_parse_back_whatever_they_hold(spark):
    draw = random.Random(3)
    # Made-up texts of template fragments, to provoke conflicts.
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "[TURN ", "[/TURN]", "]", " ", "[", "<", "a", "\n", "$1", "é𝄞"]
    roles = ["user", "assistant", "system", "x]\\b\\c", "", "[TURN a] "]
    turns = {c: [(draw.choice(roles), "".join(draw.choices(parts, k=draw.randint(0, 9)))) for _ in range(3)]
             for c in range(300)}
    df = spark.createDataFrame([(c, i, r, t) for c, ts in turns.items() for i, (r, t) in enumerate(ts)],
                               "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    rows = out.select("conv_id", chat.parsed(out.formatted).alias("turns"),
                      chat.under_mask(out.formatted, out.loss_spans).alias("loss")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == turns
    assert all(r.loss == "".join(t for role, t in turns[r.conv_id] if role == "assistant") for r in rows)


def test_main_text_of_unseen_pages(spark):
    model, draw, right, n = extract.default_model(), random.Random(99), 0, 0
    for _ in range(300):
        tree, labels = extract.labelled_page(draw)
        odds = model.marginals(tree)[0]
        runs = [(o > 0) == label for o, label, text in zip(odds, labels, tree.text) if text is not None]
        right, n = right + sum(runs), n + len(runs)
    assert right / n > 0.97
    page = ("<nav><a href=x>Home</a></nav><div class=ad>Buy now.</div><article><h1>A &amp;\n b</h1><p><b>One<br>two"
            "<p>thr<i>ee</i>.</article><div class=comments><p>I liked this a lot.</p></div><script>x='<p>'</script>")
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "id int, html string")
    assert [r.text for r in extract.extract_text(df).orderBy("id").collect()][:3] == ["A & b\nOne two\nthree.", "", ""]


def test_drawings_and_formulas_do_not_swallow_text():
    page = ("<p>One <svg class=x />two <math display='block'/>three <math><mi>x</mi><mo>=</mo><mn>2</mn>"
            "<annotation>x=2</annotation></math> four.</p><p>Five <svg><text>no</text></svg>six.</p>")
    assert [t for t in extract.parse(page).text if t] == ["One two three x=2 four.", "Five six."]


@pytest.mark.parametrize("page, texts", [
    ("<p title=it's>Hello there</p><p>We don't go</p><p>End.</p>", ["Hello there", "We don't go", "End."]),
    ("<p it's class='a>b'>One</p><p x=\"1>0\" y = 'z'>Two</p>", ["One", "Two"]),
    ("<p title=\"never closed>One</p><p>Two</p>", ["One", "Two"]),
    ("<img alt=\"x\"/><p a='b'c=\"d\">One<p =>Two</ p>", ["One", "Two"]),
    ("<p>Three<div>Four</div class='x'>Five<b", ["Three", "Four", "Five"]),
    ("<p>" + "<a href='" * 3_000, []),
])
def test_tags_end_where_browsers_end_them(page, texts):
    assert [t for t in extract.parse(page).text if t] == texts or not texts


def test_messages_give_exact_marginals():
    tree = extract.parse("<div>a<p>b</p></div>c")
    model = extract.Model({"tag:div": 0.7, "text": -0.4, "tag:p": 0.2}, [[[0.3, -1.0], [0.1, 0.9]], [[1.2, 0.0], [-0.5, 0.4]]])
    n = len(tree.parent)
    sums = np.zeros((n, 2))
    for states in np.ndindex(*[2] * n):
        score = sum(s * sum(model.weights.get(f, 0) for f in e) for s, e in zip(states, tree.evidence))
        score += sum(model.pairs[tree.text[i] is not None][states[tree.parent[i]]][states[i]] for i in range(1, n))
        for i, s in enumerate(states):
            sums[i, s] += np.exp(score)
    assert np.allclose(model.marginals(tree)[0], np.log(sums[:, 1] / sums[:, 0]))


def test_groups_of_close_copies_link_with_each_other(spark):
    draw = np.random.default_rng(7)
    one, two = np.linalg.qr(draw.normal(size=(64, 2)))[0].T
    centres = [one, 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * two]
    rows = [(i, (centres[i % 2] + draw.normal(size=64) * 1e-4).tolist()) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r)[1:] for r in neighbours.near_duplicate_vectors(df).where("vec_id > 0").collect()}
    assert got == {(39, 0, False)}


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(8, 64))
    rows = [(i, np.float32(centres[i % 8] + draw.normal(size=64) * draw.choice([0.05, 0.2, 0.33])
                           if i < 400 else draw.normal(size=64)).tolist()) for i in range(700)]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [1.0], [], [float("inf")] * 64]
    vectors = np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    linked = vectors @ vectors.T >= 0.9
    component = np.arange(700)
    for _ in range(20):
        component = np.array([component[row].min() for row in linked])
    df = spark.createDataFrame(rows + [(700 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.near_duplicate_vectors(df).collect()}
    expected = {i: (int(linked[i].sum()) - 1, int(component[i]), bool(component[i] == i)) for i in range(700)}
    assert got == expected | {700 + i: (0, 700 + i, True) for i in range(7)}
    assert neighbours.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_link_with_those_of_their_own_length(spark):
    long, short = [3.0, 4.0, 0.0], [1.0, 1.0]
    rows = [(0, long), (1, short), (2, [3.0, 4.1, 0.0]), (3, [1e300, 1e300]), (4, [1e-300, 1e-300]), (5, [3.0, 4.0]),
            (6, [3.0, 4.0, 0.0, 0.0]), (7, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicate_vectors(df).collect()}
    assert got == {0: (1, 0), 2: (1, 0), 1: (3, 1), 3: (3, 1), 4: (3, 1), 5: (3, 1), 6: (0, 6), 7: (0, 7)}


def test_the_descent_finds_links_that_the_first_graph_misses(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 32)  # as many hyperplanes as a large table has
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(60, 64))
    rows = [(i, (centres[i % 60] + draw.normal(size=64) * 0.3).tolist()) for i in range(900)]  # cosines around 0.92
    vectors = neighbours.stored(spark.createDataFrame(rows, "id long, embedding array<double>").select(
        "id", neighbours._unit(F.col("embedding")).alias("vector")), "test")
    first = neighbours.stored(neighbours._first_graph(vectors, 900, 64, 0.9, 0.62, 10, 1, 0.4), "test")
    graph = first
    for _ in range(3):
        graph = neighbours.stored(neighbours._best(graph.union(neighbours._descend(graph, vectors, 0.62, 10)), 10), "test")
    alone, refined = ({(r.a, r.b) for r in g.where("cosine >= 0.9").collect()} for g in (first, graph))
    matrix = np.array([r.vector for r in vectors.orderBy("id").collect()])
    true = {(int(a), int(b)) for a, b in np.argwhere(matrix @ matrix.T >= 0.9) if a != b}
    listed = sum(min(10, int(n)) for n in np.bincount([a for a, _ in true]))  # lists hold ten
    shares = len(alone & true) / listed, len(refined & true) / listed
    assert shares[0] < 0.8 and shares[1] > 0.95
