"""Every stage of the corpus pipeline on made-up documents, with further columns and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schu", "ber", "eng", "ol"]}  # made-up languages
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, topic string, tokens int, n_words string"


def prose(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(16)
    out = []
    for i in range(120):
        lang = ["aa", "bb"][i % 2]
        text = prose(draw, lang, 80)
        out.append((i, text, lang if i % 3 else None, f"s{i % 4}", len(text), "own", 7, "x"))
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_unknown_languages_go_and_missing_labels_are_filled(spark, rows):
    odd = [(900, "42 %", None, "s1", 4, None, None, None), (901, None, "aa", "s1", 0, None, None, None),
           (902, "zyx wvu qqq jjj " * 9, None, "s1", 9, None, None, None)]
    got = corpus_pipeline.identify_language(spark, table(spark, rows + odd), "")
    assert got.columns == table(spark, rows).columns
    assert {r.doc_id: r.lang for r in got.collect()} == {r[0]: ["aa", "bb"][r[0] % 2] for r in rows}


def test_documents_stay_where_no_language_can_be_learned(spark, rows):
    unlabelled = [(*r[:2], None, *r[3:]) for r in rows]
    assert corpus_pipeline.identify_language(spark, table(spark, unlabelled), "").count() == len(rows)


def test_shared_passages_go_and_other_columns_stay(spark, rows):
    passage = prose(random.Random(17), "aa", 50)
    shared = [(r[0], f"{r[1]} {passage}" if r[0] < 2 else r[1], *r[2:]) for r in rows] + [
        (500, passage, "aa", "s1", 1, "own", 7, "x"), (501, None, None, None, None, None, None, None)]
    got = {r.doc_id: tuple(r) for r in corpus_pipeline.remove_repeated_passages(spark, table(spark, shared), "").collect()}
    assert 500 not in got and got.pop(501)[1] is None
    assert {k: (v[1].strip(), *v[2:4], *v[5:]) for k, v in got.items()} == {r[0]: (r[1], *r[2:4], *r[5:]) for r in rows}
    assert all(v[4] == len(v[1]) for v in got.values())


def test_the_mixture_keeps_whole_rows(spark, rows):
    got = [tuple(r) for r in corpus_pipeline.mix_sources(spark, table(spark, rows), "").collect()]
    assert set(got) <= set(rows) and 0.6 * len(rows) < len(got) < len(rows)


def test_the_whole_pipeline_packs_what_it_keeps(spark, rows, tmp_path):
    table(spark, rows + [(1000 + i, *rows[0][1:]) for i in range(40)]).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0.6 * len(rows) < len({r.doc_id for r in packed}) <= len(rows)
    assert not {r.doc_id for r in packed} & set(range(1000, 1040))
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "identify language"
