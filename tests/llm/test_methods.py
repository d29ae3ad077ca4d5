"""Operators against plain versions of the same rule, and learned models on texts they have not seen (texts made up)."""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from qrmart.llm import embeddings, language_model, recurrent
from qrmart.llm.byte_bpe import SPLIT, Codec, model_bytes, read_ranks
from qrmart.llm.components import connected_components
from qrmart.llm.embeddings import near_duplicate_vectors
from qrmart.llm.language_model import score_texts
from qrmart.llm.packing import best_fit
from qrmart.llm.phrase_fingerprint import compare_with_next, fingerprint, likeness
from qrmart.llm.quality import fit_ordinal, text_features, text_scores
from qrmart.llm.simhash import near_duplicates, simhash, tree_links
from qrmart.llm.toxicity import score_toxicity, train_toxicity
from qrmart.llm.wrappers import extract_main_text


def groups(nodes, links):
    """Smallest member of each node's group, by repeated passes over all links."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


@pytest.mark.parametrize("links", [[(n, n + 1) for n in range(300)], [(0, n) for n in range(1, 300)], [(n, n + 7) for n in range(0, 300, 3)] + [(5, 5), (1, 8)]])
def test_components_of_chains_stars_and_mixtures(spark, links):
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for link in links for n in link}, links)
    for a, b in zip(sorted(found), sorted(found)[1:]):
        assert (found[a] == found[b]) == (want[a] == want[b])
    assert {*found} == {n for a, b in links if a != b for n in (a, b)}


def test_tokens_as_another_tokenizer_gives(documents):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec = Codec(model_bytes(read_ranks(path)))
    for text in [*documents, "", " ", "\n\n a", "  'll 12,5 ▁<unk><s> \x00\x7f  👩‍👩‍👧 ß" * 3, "a" * 5000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_tree_finds_the_groups_of_all_pairs():
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(20)]
    prints = list({c ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for c in centres for _ in range(15)})
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert groups(prints, list(tree_links(prints, 3))) == groups(prints, pairs)


def test_simhash_groups(spark, monkeypatch):
    """Near copies by the hundred in one group; once with shards that must be divided."""
    from qrmart.llm import simhash as module

    random.seed(5)
    base = [f"w{random.randrange(10**6)}" for _ in range(400)]
    texts = {n: " ".join([*base[: n % 90], f"edit{n}", *base[n % 90 + 1 :]]) for n in range(150)}
    texts |= {n: " ".join(f"u{random.randrange(10**6)}" for _ in range(30)) for n in range(150, 250)}
    texts |= {250: None, 251: "  "}
    prints = {n: simhash((t or "").encode()) for n, t in texts.items()}
    want = groups(texts, [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for rows in (module.TREE_ROWS, 8):
        monkeypatch.setattr(module, "TREE_ROWS", rows)
        found = near_duplicates(docs).collect()
        assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == prints
        assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_vector_links_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32))
    vectors = np.concatenate([c + 0.25 * rng.standard_normal((40, 32)) for c in centres]).astype(np.float32)
    vectors[:100] = vectors[0]
    labels = rng.integers(0, 2, len(vectors))
    rows = [(n, v.tolist(), int(k)) for n, (v, k) in enumerate(zip(vectors, labels))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), leaf_rows=64).toPandas().set_index("vec_id").sort_index()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    want = linked.sum(axis=1)
    assert want.sum() > 5000 and (found.n_links <= want).all()
    assert found.n_links.sum() >= 0.999 * want.sum()
    least = groups(range(len(rows)), list(zip(*np.nonzero(linked))))
    assert (found.component_id == [least[n] for n in found.index]).mean() > 0.999


def test_vectors_that_all_link_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 100)
    rng = np.random.default_rng(6)
    vectors = np.concatenate([1 + 0.01 * rng.standard_normal((700, 16)), rng.standard_normal((50, 16)) - 1])
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), leaf_rows=64).toPandas().set_index("vec_id").sort_index()
    assert (found.n_links[:700] == 699).all() and (found.component_id[:700] == 0).all() and (found.component_id[700:] >= 700).all()


def test_deep_forests_copy_vectors_few_times():
    """20,000 sampled vectors in leaves of 16, as a table of millions would have."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    sample, sizes = unit(rng.standard_normal((20_000, 48))), [0]
    forest = embeddings.grow_forest(sample, 16, 0.93, 1e-3, np.random.default_rng(9), sizes)
    rows = unit(rng.standard_normal((2000, 48)))  # not sampled
    away = rng.standard_normal(rows.shape)
    partners = 0.93 * rows + np.sqrt(1 - 0.93**2) * unit(away - (away * rows).sum(axis=1, keepdims=True) * rows)
    shares, copies = zip(*(embeddings.meetings(tree, rows, partners) for tree in forest))
    assert np.prod(1 - np.array(shares)) < 0.005 and sum(copies) < 60
    assert len(pickle.dumps(forest)) < 20e6


def test_links_of_a_dense_leaf_are_not_kept():
    rows = np.ones((5000, 4)) / 2
    tracemalloc.start()
    links, root = embeddings.compare_leaf(rows, np.ones(5000, np.int64), [np.array([1])] * 5000, 1, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (links == 4999).all() and (root == 0).all() and peak < 200e6


def test_best_fit_takes_the_fullest_compatible_bin():
    assert list(best_fit([(6, 1, 0), (5, 2, 0), (4, 1, 0), (4, 0, 0), (1, 2, 0), (1, 4, 1), (1, 8, 1)], 10)) == [0, 1, 1, 0, 2, 1, 2]


def test_fingerprints_and_successors(spark):
    texts = {5: "one two three four five six", 9: "seven eight", 12: "", 30: "one two three four five six"}
    found = {r["doc_id"]: r for r in compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    edited = {5: "one two three seven eight", 9: "seven ", 12: "", 30: "one two three " + "one two three"}
    assert {n: r["edited_sha256"] for n, r in found.items()} == {n: hashlib.sha256(t.encode()).hexdigest() for n, t in edited.items()}
    assert found[30]["near_next"] == 1 and found[5]["fingerprint"] == found[30]["fingerprint"] and found[9]["near_next"] < 0.05
    words = [f"w{n}" for n in range(600)]
    assert abs(likeness(*(fingerprint(" ".join(w).encode()) for w in (words[:400], words[200:]))) - 1 / 3) < 0.15


def test_four_grades_in_order():
    """Made-up texts whose share of shouted words rises as their grade falls."""
    random.seed(1)
    texts, grades = [], []
    for n in range(1200):
        grade = n % 4
        texts.append(" ".join(w.upper() + "!!" if random.random() < 0.3 * (3 - grade) else w for w in (f"w{random.randrange(500)}" for _ in range(80))).encode())
        grades.append(grade)
    model = fit_ordinal(*text_features(texts[:800]), np.array(grades[:800]))
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(text_scores(texts[800:], model.weights))
    assert (np.diff(above, axis=1) <= 0).all()
    assert np.abs(above.sum(axis=1) - grades[800:]).mean() < 0.35


def test_toxic_words_learned_without_clean_examples(spark):
    """Made-up texts; `zork` and its inflected forms stand for an insult."""
    random.seed(4)
    rows = []
    for n in range(1500):
        words = [f"{random.choice('abcdefgh')}{random.randrange(3000):x}qu" for _ in range(50)]
        toxic = n % 8 == 0
        if toxic:
            words[random.randrange(50)] = random.choice(["ZORKEN", "zorkal,", "zorkist"])
        rows.append((n, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.filter("doc_id < 1000").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = score_toxicity(docs.filter("doc_id >= 1000"), model).toPandas()
    assert ((scores.score >= 0.5) == (scores.doc_id % 8 == 0)).mean() > 0.97


def test_network_slopes_by_small_steps():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, recurrent.SYMBOLS, n).astype(np.int16) for n in (9, 5, 12)]
    start = recurrent.initial(rng.random(recurrent.SYMBOLS) * 10)
    total = lambda flat: recurrent.text_log10(flat, texts).sum()
    trainer = recurrent.Trainer(start, rate=0.003)
    for _ in range(30):
        trainer.learn(texts)
    assert total(trainer.flat) > total(start) + 5


def test_network_keeps_its_size_and_updates_often():
    assert recurrent.UNITS >= 16
    trainer = recurrent.Trainer(recurrent.initial(np.ones(recurrent.SYMBOLS)))
    trainer.learn([np.arange(recurrent.WINDOW, dtype=np.int16)] * 1024)
    assert trainer.steps >= 8


def test_likelihoods_are_exact_for_counts_and_better_on_unseen_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    training = docs.filter("doc_id % 5 <> 1")
    found = score_texts(docs, training).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: r["text"].encode().lower().split() + [b"end of text"] for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for n, words in texts.items():
        for w in words if n % 5 != 1 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for n, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert found.n_known[n] == sum(w in counts for w in words) and found.n_tokens[n] == len(words)
        assert abs(found.base_score[n] - base) < 1e-6 * abs(base)
    unseen = found[found.index % 5 == 1]
    assert unseen.score.sum() > unseen.base_score.sum()


def test_likelihoods_hold_when_the_rows_lie_in_many_small_files(spark, medium_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 100_000)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    sums = []
    for files in (1, 50):
        docs.repartition(files).write.parquet(f"{tmp_path}/{files}")
        with_files = spark.read.parquet(f"{tmp_path}/{files}").repartition(files)
        found = score_texts(with_files, with_files.filter("doc_id % 5 <> 1")).filter("doc_id % 5 = 1")
        sums.append(found.agg(F.sum("score"), F.sum("base_score")).first())
    (one, base), (many, _) = sums
    assert abs(many - one) < 0.01 * (one - base)


def test_main_text_without_the_other_parts(spark):
    """Made-up pages of two hosts: one marks its article, one has only plain blocks around a fixed notice."""
    marked = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
              "<article><h1>{0}</h1><p>First &lt;b&gt; {0}<br>line\n two</p>{1}<script>x='</p>'</script><form>Name</form>"
              "<section class=\"comments\"><p>I agree</p></section></article><aside>More</aside><footer>F</footer></body></html>")
    plain = "<body><div id=top-menu>Menu</div><div><p>All rights kept</p></div><div class=text><p>{0} one<p>{0} two</div>"
    pages = [(n, f"http://a.com/{n}", marked.format(f"t{n}", "<p>Extra</p>" * (n % 3))) for n in range(6)]
    pages += [(n, f"http://b.com/{n}", plain.format(f"t{n}")) for n in range(6, 12)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {n: "\n".join([f"t{n}", f"First <b> t{n} line two", *["Extra"] * (n % 3)]) for n in range(6)} | {n: f"t{n} one\nt{n} two" for n in range(6, 12)}


def page_texts(spark, pages):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text_of_a_host_with_and_without_article_elements(spark):
    """Made-up pages; those without a URL share a wrapper."""
    article, post = "<body><nav>Menu</nav><article><p>story {0}</article>", "<body><div class=menu>Menu</div><div class=post><p>post {0}</div>"
    pages = [(url, html.format(n)) for url in ("http://a.com/", None) for html in (article, post) for n in range(4)]
    assert page_texts(spark, pages) == [f"{kind} {n}" for _ in range(2) for kind in ("story", "post") for n in range(4)]


def test_main_text_in_elements_named_after_other_parts(spark):
    """Made-up pages."""
    comments = "<div id=comments><article class=comment><p>I agree</article></div>"
    bodies = [
        "<body class='has-sidebar'><article><p>story {0}</article>" + comments,
        "<body><article class='post comments-open'><p>story {0}<div class=comments>I agree</div></article>" + comments,
        "<body><main><div class='with-sidebar'><article><p>story {0}</article></div>" + comments + "</main>",
        "<body class='has-sidebar'><div class=post><p>story {0}</div>",
    ]
    pages = [(f"http://{host}.com/", html.format(n)) for host, html in enumerate(bodies) for n in range(4)]
    assert page_texts(spark, pages) == [f"story {n}" for _ in bodies for n in range(4)]
