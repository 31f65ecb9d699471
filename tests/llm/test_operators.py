"""The corpus operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import base64
import functools
import hashlib
import math
import random
import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import (
    archive,
    boilerplate,
    decontaminate,
    language,
    mixing,
    near_duplicates,
    near_vectors,
    personal_data,
    repeated_passages,
    suffix_tree,
)
from roadlens.llm.components import components
from roadlens.llm.storage import packed, stored, stored_for_now, unpacked
from roadlens.session import work_path

WORDS = [a + b for a in "ba de ki lo mu na po ra su te".split() for b in "n r s l m".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = [(i, prose(i, 30 + 7 * (i % 20))) for i in range(60)]
    near = [(100 + i, edited(base[i % 5][1], 25 + i)) for i in range(100)]
    odd = [(300, None), (301, ""), (302, " \t\n"), (303, "One"), (304, "one"), (305, "Ünï cødé wörds\x85x"),
           (306, base[3][1].upper()), (307, prose(3, 20_000)), (308, base[3][1] + "\n" + base[4][1]), (None, base[3][1])]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that operators could use inside.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts],
                                 "doc_id long, text string, host string, n long, id string").repartition(5)


def linked(sets: dict, similar) -> dict:
    label = {k: k for k in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and similar(sets[a], sets[b]):
                    label[a] = min(label[a], label[b])
        if label == before:
            return label
    return label


def test_first_branches_share_no_sketch_position():
    trees = near_duplicates.Trees()

    def children(sketch: np.ndarray) -> list[int]:
        rows = pa.RecordBatch.from_pydict({"node": [-1 - t for t in range(trees.trees)], "id": [1] * trees.trees,
                                           "own": [1] * trees.trees, "sketch": [sketch.tobytes()] * trees.trees})
        return next(near_duplicates._branch(iter([rows]), trees, 1)).column("node").to_pylist()

    plain = np.zeros(near_duplicates.POSITIONS, np.uint16)
    same = children(plain)
    moved = [sum(a != b for a, b in zip(same, children(np.where(np.arange(len(plain)) == i, 1, plain).astype(np.uint16)), strict=True))
             for i in range(len(plain))]
    assert max(moved) == 1 and sum(moved) == trees.trees * trees.branches * trees.tokens


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    missing = sets.pop(None)
    want = linked(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    # Small nodes make the trees branch and use pivots even on few rows.
    for trees in (near_duplicates.Trees(), near_duplicates.Trees(small=4, loose=2)):
        found = near_duplicates.near_duplicates(docs, shingle_words=size, trees=trees).collect()
        assert len(found) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
            i: (len(sets[i]), want[i], want[i] == i) for i in sets}
        assert [(r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is None] == [(len(missing), None, True)]


def test_repeated_passages_match_all_windows(docs, texts):
    first, want = {}, {}
    for i, t in sorted(x for x in texts if x[0] is not None):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k: k + 50]), i) != i:
                gone.update(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    found = repeated_passages.passage_digests(docs).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found if r.doc_id is not None} == want
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    assert sum(v[1] for v in want.values()) > 1000


def test_a_full_sketch_loses_no_passage(docs):
    # 2**16 cells or fewer: many anchors share one, so more windows are grouped exactly.
    wide = repeated_passages.without_repeated_passages(docs)
    narrow = repeated_passages.without_repeated_passages(docs, max_sketch_bits=16)
    assert wide.exceptAll(narrow).isEmpty()


def test_texts_reach_python_in_small_batches(spark):
    """A task holds a batch several times over, so a few thousand long texts must not come as one."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("ban "), 2500).alias("text"))
    found = [r.size for r in stored(rows.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_a_table_stored_for_now_leaves_no_rows(spark):
    with stored_for_now(spark.range(5), "numbers") as rows:
        path = rows.inputFiles()[0].rsplit("/", 1)[0]
        assert rows.count() == 5
    assert spark.read.parquet(path).count() == 0


def test_contamination_matches_all_windows(spark, docs, texts):
    items = [(1, " ".join(texts[3][1].split()[2:18])), (2, texts[4][1].upper()), (3, "One"), (4, None), (5, "?!"),
             (6, prose(999, 40)), (7, texts[3][1]), (None, texts[5][1])]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for i, t in items:
        w = cut(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n and i else 0):
            windows.setdefault(tuple(w[k: k + n]), set()).add(i)
    found = decontaminate.contamination_digests(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: tuple(r[1:]) for r in found}
    for i, t in texts:
        w, hit, ids = cut(t), set(), set()
        for n in (1, 13):
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k: k + n])):
                    ids |= own
                    hit.update(range(k, k + n))
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert got[i] == (len(w), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(w)), i


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_near_vectors_match_all_pairs(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(150, 12))
    rows = np.concatenate([base, base[:80] + r.normal(size=(80, 12)) * 0.15, base[:30], base[:1] * 1e30])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    want = linked({i: {i} for i in range(len(rows))}, lambda a, b: near[min(a), min(b)])
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] * 12]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>").withColumn("v", F.lit(1))
    found = {r.vec_id: tuple(r[1:]) for r in near_vectors.near_vectors(df, cell_rows=20).collect()}
    assert found == {i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in range(len(rows))} | {
        1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_near_vectors_of_many_cells(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(1500, 64))
    rows = np.concatenate([base, base[:700] + r.normal(size=(700, 64)) * 0.3])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(df, cell_rows=20).collect()}
    assert near.sum() > len(rows) + 100 and found == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}
    # A hundred times the cells need few more rows for each vector.
    few, many = (near_vectors._divisions(directions, 0.95, 1e-6) for directions in (10, 1000))
    assert few <= many < 2 * few


def test_patterns_find_what_plain_searches_find():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choices("a@.12+ -(é", k=40))
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_the_span_field_adds_other_notations(spark):
    # All addresses and numbers are made up.
    rows = [(i, f"{prose(i, 4)} {x} {prose(-i, 4)}") for i, x in enumerate(
        [f"+1 ({200 + i}) 555-{1000 + i}" for i in range(40)] + [f"u{i}@mail{i}.example.com" for i in range(40)]
        + [f"10.{i}.7.{i + 3}" for i in range(40)] + ["4111 1111 1111 1111", "5500005555555559"] * 5)]
    rows += [(900, None), (901, ""), (902, "call (415) 555-2671 today"), (903, "on 2015-01-02 we met 30 people")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in personal_data.personal_data_digests(df).collect()}
    assert len(out) == len(rows) and out[0].n_phone == 1 and out[45].n_email == 1 and out[85].n_ip == 1
    assert out[902].spans == "phone:5:19" and out[902].n_phone == 0
    assert out[900].spans == out[901].spans == out[903].spans == ""


def test_scores_match_word_counts_and_form_a_distribution(spark, docs, texts):
    cut = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in texts}
    counts = Counter(w for i, t in texts for w in [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None])
    total, distinct = sum(counts.values()), len(counts)
    settings = suffix_tree.TreeSettings(common=1e-3, divergence=2)
    tree = suffix_tree.learn(docs.select("text"), settings)
    found = {r.doc_id: r for r in suffix_tree.score(docs, tree).collect()}
    for i, words in cut.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == found[i].n_known == len(words)
    # What the states give to next words and what they leave to their parents sums to 1 for each state.
    for states in tree.states:
        rows = states.toPandas().groupby("context").agg({"share": "sum", "rest": "first"})
        assert len(rows) and (rows.rest > 0).all()
        assert (rows.share + rows.rest).to_numpy() == pytest.approx(1)
    # The same scores word by word, from the counts of all runs of up to three words.
    runs = Counter(tuple(w[k: k + n]) for i, t in texts for w in [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]]
                   for n in (1, 2, 3) for k in range(len(w) - n + 1))
    after = {}
    for run, n in runs.items():
        if n >= 2:
            after.setdefault(run[:-1], {})[run[-1]] = n

    @functools.cache
    def chance(context, word):
        if not context:
            return (counts[word] + 1) / (total + distinct + 1)
        shares = {w: (n - 0.5) / runs[context] for w, n in after.get(context, {}).items()}
        parents = {w: chance(context[1:], w) for w in shares}
        rest, left = 1 - sum(shares.values()), max(1e-12, 1 - sum(parents.values()))
        gain = sum(p * math.log(p / parents[w]) for w, p in shares.items()) + rest * math.log(rest / left)
        own = chance(context[1:], word)
        return shares.get(word, 0) + rest * own if shares and runs[context] * gain >= 2 else own

    for i, words in cut.items():
        assert found[i].score == pytest.approx(sum(math.log10(chance(tuple(words[max(0, k - 2): k]), w)) for k, w in enumerate(words)))
    nexts = [w for w in counts if w] + ["unseen-word"]
    one = suffix_tree.score(spark.createDataFrame([(0, "ban")], "doc_id long, text string"), tree).first().score
    start = math.log10((counts["ban"] + 1) / (total + distinct + 1))
    rows = spark.createDataFrame([(i, f"ban {w}") for i, w in enumerate(nexts)], "doc_id long, text string")
    after = suffix_tree.score(rows, tree).toPandas().score
    ends = suffix_tree.score(spark.createDataFrame([(i, f"{w}") for i, w in enumerate(nexts)], "doc_id long, text string"), tree)
    assert len(after) == len(nexts) and ends.count() == len(nexts) and one < start


def test_each_run_of_the_tree_is_stored_once(spark, docs, texts):
    folder = Path(work_path(spark, "llm").removeprefix("file:"))
    before = set(folder.glob("*"))
    suffix_tree.learn(docs.select("text"), suffix_tree.TreeSettings(divergence=2))
    kept = {p.name: spark.read.parquet(str(p)).count() for p in set(folder.glob("*")) - before}
    runs = Counter(tuple(w[k: k + n]) for _, t in texts for w in [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]]
                   for n in (1, 2, 3) for k in range(len(w) - n + 1))
    assert sum(n for name, n in kept.items() if not name.startswith("states")) <= sum(len(run) == 1 or n > 1 for run, n in runs.items())


def test_packed_rows_hold_every_value():
    pick = np.random.default_rng(5)
    parts, keys, pairs = pick.integers(0, 40, 10_000).astype(np.uint16), np.arange(10_000), pick.random((10_000, 2))
    batches = list(packed(parts, {"keys": keys, "pairs": pairs}, batch_bytes=20_000))
    table = pa.Table.from_batches(batches)
    assert len(table) == 40 and max(b.num_rows for b in batches) < 10
    found = unpacked(table["keys"], np.int64)
    assert sorted(found) == list(keys) and (unpacked(table["pairs"], float).reshape(-1, 2) == pairs[found]).all()
    assert all((parts[np.frombuffer(k.as_py(), np.int64)] == p.as_py()).all() for p, k in zip(table["part"], table["keys"], strict=True))


def test_counting_runs_takes_less_memory_than_holding_them():
    pick = np.random.default_rng(3)
    held = [tuple(pick.integers(0, 1 << 64, (2, 50_000), np.uint64)) for _ in range(20)]
    held += held[:5]
    tracemalloc.start()
    rows = sum(batch.num_rows for batch in suffix_tree._tally(held))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 1_000_000 and peak < sum(x.nbytes for pair in held for x in pair)
    assert sum(np.asarray(batch["n"]).sum() for batch in suffix_tree._tally(held)) == 1_250_000


def test_a_phrase_keeps_its_state_in_a_large_corpus(spark):
    # Two million other words.
    large = spark.range(20).select(F.repeat(F.lit("ban "), 100_000).alias("text"))
    phrase = spark.createDataFrame([("kin mon",)] * 3, "text string")
    tree = suffix_tree.learn(large.unionByName(phrase))
    found = suffix_tree.score(spark.createDataFrame([(1, "kin mon")], "doc_id long, text string"), tree).first()
    assert found.score > found.base_score + 5


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz", "cc": "абвгд"}
    pick = random.Random(2)
    rows = [(i, " ".join("".join(pick.choices(s, k=4)) for _ in range(30)), lang)
            for i, (lang, s) in enumerate(list(alphabets.items()) * 20)]
    rows += [(100, None, "aa"), (101, "12 !?", "bb"), (102, "abcd edcb", None), (103, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.held_out_languages(df).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[:60])
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "aa", "und"]
    assert {r.lang_pred for r in language.identify(df, {}).collect()} == {"und"}


def test_archive_gives_back_every_record(spark, scratch):
    pages = [(1, "http://a.org", "same"), (2, "http://b.org/\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "é\r\n\r\nz"),
             (6, "u", "same")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    back = archive.read_archive(spark, f"{scratch}/a")
    assert {r.record: bytes(r.payload) for r in back.collect()} == {i: (h or "").encode() for i, _, h in pages}
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    report = {r.page_id: tuple(r[1:]) for r in archive.record_report(back).collect()}
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert report[1] == (4, digest(b"same"), "revisit", 6) and report[6] == (4, digest(b"same"), "response", None)
    assert report[3] == (0, digest(b""), "revisit", 4) and report[2][3] == 6
    record = bytes(back.where("record = 5").select(archive.warc_record().alias("r")).first().r)
    head, _, body = record.partition(b"\r\n\r\n")
    assert body == "é\r\n\r\nz\r\n\r\n".encode() and b"Content-Length: 7" in head


def test_boilerplate_is_relative_to_the_host(spark):
    rows = [(i, "a", f"menu\nonly {i}\n\nmenu ") for i in range(10)] + [(20 + i, "b", f"line {i}") for i in range(9)]
    rows += [(30, "b", "menu\nx"), (31, "c", "menu"), (32, None, None), (33, None, "menu")]
    df = spark.createDataFrame(rows, "doc_id long, host string, text string").withColumn("common", F.lit(1))
    found = {r.doc_id: (r.text, r.n_dropped) for r in boilerplate.without_boilerplate(df, F.col("host")).collect()}
    assert found[3] == ("only 3\n", 2) and found[30] == ("menu\nx", 0) and found[31] == ("menu", 0)
    assert found[32] == (None, 0) and found[33] == ("menu", 0) and len(found) == len(rows)


def test_small_hosts_lose_their_menu_too(spark):
    rows = [(10 * n + i, f"h{n}", f"menu\nonly {i}") for n in (1, 2, 3, 4) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = {r.doc_id: r.text for r in boilerplate.without_boilerplate(df, F.col("host")).collect()}
    assert found == {i: t if h == "h1" else t.removeprefix("menu\n") for i, h, t in rows}


def test_small_sources_of_different_documents_stay_whole(spark):
    rows = [(1000 * n + i, f"{prose(1000 * n + i, 9)}\n{prose(-1000 * n - i, 9)}", f"s{n}", 1) for n in (5, 10, 19) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.without_site_lines(spark, df, "").collect())) == sorted(rows)


def test_one_of_many_copies_outlives_the_site_lines(spark):
    page = lambda seed: "\n".join(prose(100 * seed + k, 12) for k in range(8))
    near = page(500).split()
    texts = [page(i) for i in range(30)] + [page(400)] * 12
    texts += [page(500).replace(near[8 * i], f"changed{i}", 1) for i in range(12)]
    df = spark.createDataFrame([(i, f"home news about\n{t}", "s", 1) for i, t in enumerate(texts)] + [(90, "home news about", "s", 1)],
                               "doc_id long, text string, source string, n_chars long")
    found = corpus_pipeline.without_site_lines(spark, df, "")
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(texts)) | {90: "home news about"}
    kept = corpus_pipeline.one_of_each_group(spark, found, "")
    assert {r.doc_id for r in kept.collect()} == {*range(31), 42, 90}


def test_rates_reach_the_targets(spark):
    pick = np.random.default_rng(1)
    rows = [(int(pick.integers(1, 500)), pick.dirichlet([0.3, 0.3, 0.3]).tolist()) for _ in range(500)] + [(0, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "n_tokens long, domains array<double>")
    out = mixing.with_rates(df, [0.5, 0.3, 0.2]).collect()
    total = sum(r.n_tokens for r in out)
    shares = [sum(r.n_tokens * r.rate * r.domains[k] for r in out) / total for k in range(3)]
    assert shares == pytest.approx([0.5, 0.3, 0.2], abs=2e-3) and min(r.rate for r in out) >= 0


def test_mixing_leaves_out_the_unwanted_domain(spark):
    # The words that mark the labels are made up.
    rows = [(i, prose(i, 30) + (" nastyword vileword" if i % 5 == 0 else "") + (" %%% $$$" if i % 7 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 != 0), int(i % 5 == 0)) for i in range(200)] + [(5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.rate for r in mixing.mixed(docs, labels).collect()}
    assert len(found) == 302
    assert all((found[i] == 0) == (i % 5 == 0) for i in range(200, 300))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates.near_duplicates(docs), repeated_passages.passage_digests(docs),
                   decontaminate.contamination_digests(docs, items), language.held_out_languages(docs),
                   suffix_tree.held_out_scores(docs), personal_data.personal_data_digests(docs),
                   boilerplate.without_boilerplate(docs, F.col("lang")), mixing.mixed(docs, labels),
                   near_vectors.near_vectors(docs.selectExpr("doc_id vec_id", "array(1F) embedding"))):
        assert result.count() == 0


def test_patterns_match_plain_regular_expressions():
    """Numbers made up at random, with long runs of zeros."""
    def plain(text: str) -> list[tuple[str, int, int]]:
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        ips = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) < 256 for p in m[0].split("."))]
        cards = [m for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                 if 13 <= len(digits(m)) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
                                                       for i, c in enumerate(digits(m)[::-1])) % 10 == 0]
        phones = [m for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        return [(k, *m.span()) for k, found in (("ip", ips), ("card", cards), ("phone", phones)) for m in found]

    rng = random.Random(4)
    texts = ["0" * 5000 + ".1.1.1", "1.2.3." + "0" * 6000 + "4", "1.2.3.4.5.6.7.256 1.2.3.4.5"]
    for _ in range(3000):
        pieces = rng.choices(["+", ".", "-", " ", "(", ")", "x", "00", *(str(rng.randrange(10 ** rng.randint(1, 5))) for _ in range(12))], k=30)
        texts.append("".join(pieces))
    kinds = set()
    for text in texts:
        found = [s for s in personal_data.pattern_spans(text) if s[0] != "email"]
        assert found == plain(text)
        kinds |= {s[0] for s in found}
    assert kinds == {"ip", "card", "phone"}


def test_copies_count_as_pages_unless_they_are_merged(spark):
    """Half of a host's pages are one page, made up for the test."""
    rows = [(i, "a", "\tmenu \nsame text" if i < 10 else f"menu{i}\nown text {i}") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = {r.doc_id: r.text for r in boilerplate.without_boilerplate(df, F.col("host")).collect()}
    assert found[3] == "" and found[15] == "menu15\nown text 15"
    groups = spark.createDataFrame([(i, 0) for i in range(10)], "doc_id long, group long")
    found = {r.doc_id: r.text for r in boilerplate.without_boilerplate(df, F.col("host"), copies=groups).collect()}
    assert found == {i: t for i, _, t in rows}


def test_page_text_and_hosts(spark):
    page = ("<html><HEAD><style type='x'>p < 1 {}</style></head><body>\n <p>One  two</p>  \n\n<script>if (a<b) 'x'</SCRIPT >"
            "</script>three<br/>é &amp; 4 < 5</body><script>left open")
    assert boilerplate.visible_lines(page).split("\n") == ["One  two", "three", "é &amp; 4 < 5", "left open"]
    began = time.process_time()
    for odd in (" " * 1_000_000, "<script>" * 100_000, "<" * 1_000_000, "<style>a</style>" * 50_000, "<script " * 100_000):
        boilerplate.visible_lines(odd)
    assert time.process_time() - began < 10
    rows = spark.createDataFrame([("<p>a</p>", "HTTPS://user@Host.Example:80/x?y"), (None, "no address"), ("", None)], "html string, url string")
    found = rows.select(boilerplate.page_lines(F.col("html")), boilerplate.url_host(F.col("url"))).collect()
    assert sorted(map(tuple, found), key=repr) == [("", None), ("a", "host.example"), (None, None)]
