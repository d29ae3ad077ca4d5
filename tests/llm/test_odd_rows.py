"""Every operator on empty tables and on rows with nulls, repeats, very long texts and extra columns (all made up)."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from qrmart.llm.byte_bpe import encode_texts
from qrmart.llm.embeddings import near_duplicate_vectors
from qrmart.llm.jobs import url_verdicts
from qrmart.llm.language_model import score_texts
from qrmart.llm.packing import pack_documents, words_and_cluster
from qrmart.llm.phrase_fingerprint import compare_with_next
from qrmart.llm.quality import grade_documents, train_quality
from qrmart.llm.simhash import near_duplicates
from qrmart.llm.toxicity import score_toxicity, train_toxicity
from qrmart.llm.url_rules import judge_urls
from qrmart.llm.wrappers import extract_main_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, `group` int, place int"
ROWS = [
    (1, None, None, None, None, None, None, None, None),
    (2, "", "en", "a", 0, 0.1, 1, 1, 1),
    (3, " \n\t ", "en", "a", 4, 0.1, 1, 1, 1),
    (4, "one word\u00a0more é 世界 \U0001f600 'll", "en", "a", 9, 0.1, 1, 1, 1),
    (5, "same text of five words", "en", None, 9, 0.1, 1, 1, 1),
    (6, "same text of five words", "en", "b", 9, 0.1, 1, 1, 1),
    (7, "x" * 2_000_000, "en", "b", 9, 0.1, 1, 1, 1),
    (8, "long words " * 50_000, "en", "b", 9, 0.1, 1, 1, 1),
]


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def rated(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


OPERATORS = {
    "tokens": lambda s, d: encode_texts(d, ranks(), decode=True),
    "fingerprints": lambda s, d: compare_with_next(d),
    "likelihoods": lambda s, d: score_texts(d, d),
    "simhash": lambda s, d: near_duplicates(d),
    "quality": lambda s, d: grade_documents(d, train_quality(d, rated(s, [(5, 0), (6, 1), (7, None)])), 1),
    "toxicity": lambda s, d: score_toxicity(d, train_toxicity(d, rated(s, [(5, 0), (6, 1), (7, None)]).withColumnRenamed("grade", "toxic"))),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_one_row_for_each_document(spark, name):
    out = OPERATORS[name](spark, spark.createDataFrame(ROWS, DOCS)).collect()
    assert sorted(r["doc_id"] for r in out) == [r[0] for r in ROWS]
    assert OPERATORS[name](spark, spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_rows_stay_rows(spark):
    docs = spark.createDataFrame([ROWS[4], ROWS[4], ROWS[5]], DOCS)
    for name in ("tokens", "likelihoods", "simhash", "quality", "toxicity"):
        assert OPERATORS[name](spark, docs).count() == 3, name


def test_packing_lays_out_every_row(spark):
    docs = spark.createDataFrame([*ROWS, ROWS[4]], DOCS)
    out = pack_documents(words_and_cluster(docs), capacity=16).toPandas()
    assert out.groupby("doc_id").n_tokens.sum().to_dict() == {1: 1, 2: 1, 3: 1, 4: 7, 5: 12, 6: 6, 7: 2, 8: 100_001}
    assert out.groupby("sequence").n_tokens.sum().max() <= 16
    assert pack_documents(words_and_cluster(spark.createDataFrame([], DOCS))).count() == 0


def test_vectors_that_link_with_nothing(spark):
    kind = "vec_id long, embedding array<float>, label int, space int"
    good = [0.6, 0.8]
    rows = [(1, None, 1, 0), (2, [], 1, 0), (3, [0.0, 0.0], 1, 0), (4, [None, 1.0], 1, 0), (5, [float("nan"), 1.0], 1, 0), (6, good, None, 0),
            (7, good, 1, 0), (8, good, 1, 0), (9, [*good, 0.0], 1, 0), (10, good, 2, 0), (11, [1.2, 1.6], 1, 0)]
    out = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(spark.createDataFrame(rows, kind)).collect()}
    assert out == {**{n: (0, n, True) for n in (1, 2, 3, 4, 5, 6, 9, 10)}, 7: (2, 7, True), 8: (2, 7, False), 11: (2, 7, False)}
    assert near_duplicate_vectors(spark.createDataFrame([], kind)).count() == 0


def test_pages_without_url_or_html(spark):
    kind = "page_id long, url string, html string, host string, rule string, places string"
    rows = [(1, None, None, "", "", ""), (2, "x", "", "", "", ""), (3, "http://A.com", "<p>Hi &amp; bye<", "", "", ""), (3, "http://A.com", "<p>Hi &amp; bye<", "", "", "")]
    pages = spark.createDataFrame(rows, kind)
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()) == [(1, "", 0), (2, "", 0), (3, "Hi & bye<", 9), (3, "Hi & bye<", 9)]
    rules = spark.createDataFrame([("com", "", "block")], "host string, path string, verdict string")
    assert sorted((r["page_id"], r["host"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()) == [
        (1, "", None, "allow"), (2, "", None, "allow"), (3, "a.com", "com", "block"), (3, "a.com", "com", "block")]
    assert judge_urls(pages, rules.filter("false")).filter("verdict = 'allow'").count() == 4
    empty = spark.createDataFrame([], kind)
    assert extract_main_text(empty).count() == 0 and judge_urls(empty, rules).count() == 0


def test_verdict_of_every_listed_rule(spark, tmp_path):
    """One made-up page for each rule, and one that none fits."""
    urls = ["http://a.org/x", "http://example.org/es/x", "http://www.example.org/en/12", "http://a.com/fr/x", "http://a.com/de/x", "http://a.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert [(r["rule"], r["verdict"]) for r in url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow")]


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    folder = str(tmp_path)
    clean = [(n, " ".join(f"w{(n * 37 + k * k) % 997}" for k in range(40)), "en", f"s{n % 7}", 1) for n in range(60)]
    rows = [*clean, (100, clean[5][1], "en", "s1", 1), (101, None, None, None, None)]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in docs.collect()) == [*range(60), 101]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {*range(60), 101}
