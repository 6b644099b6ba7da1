"""Corpus operators against brute force on small, made-up texts with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from weighbridge.llm import (
    components, interpolation, line_quality, main_text, nearest, packing, repeats, segmentation, simhash, toxicity,
    url_rules,
)

# Made-up documents: shared passages, copies, repeats, odd white space and empty texts.
DICE = random.Random(5)
VOCABULARY = ["".join(DICE.choices("abcdeé", k=DICE.randint(1, 6))) for _ in range(400)]


def _words(n: int) -> str:
    return " ".join(DICE.choices(VOCABULARY, k=n))


PASSAGE = _words(70)
TEXTS = ([_words(DICE.randint(1, 200)) for _ in range(40)] + [f"{_words(9)}\n{PASSAGE} \t{_words(k)}" for k in range(12)]
         + [None, "", " \n", "one", "a b c d e " * 30, PASSAGE, PASSAGE])
SCHEMA = "doc_id long, text string, lang string, source string, stats string, chunk string, rest string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, PASSAGE, None, None, None, None, None)], SCHEMA).cache()


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_statistics_match_a_direct_count(docs):
    for r in line_quality.judge(docs).collect():
        w = _tokens(r.text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(5)}
        assert (r.quality.n_words, r.quality.n_repeat_words) == (len(w), len(covered))


def test_a_very_long_text_repeats_only_its_repeated_words(spark):
    count = 1_000_000
    text = " ".join(map(str, [*range(count), *range(5)]))
    stats = line_quality.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").first().stats
    assert (stats.n_words, stats.n_repeat_words) == (count + 5, 10)


def test_frequent_host_lines_go_and_depleted_documents_with_them(spark):
    notice = "All rights reserved by the made-up example site and its owners"
    rows = [(i, f"{notice}\n{_words(40)}", None, "h") for i in range(30)] + [(99, f"{notice}\n{notice} ", None, "h")]
    kept = line_quality.keep_sound(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                   "").collect()
    assert len(kept) == 30 and not any(notice in r.text for r in kept)


def test_a_notice_is_found_among_near_copies_and_thin_documents(spark):
    notice = "Read our made-up terms of use before you go on"
    copies = []
    for i in range(200):
        words = _words(40).split()
        copies += [f"{notice}\n{' '.join([*words[:k], f'edit{i}x{k}', *words[k + 1:]])}" for k in range(6)]
    thin = [f"{notice}\n{_words(40)}" for _ in range(30)] + [f"{notice}\n{_words(3)}" for _ in range(120)]
    rows = [(i, t, None, h) for h, texts in (("a", copies), ("b", thin)) for i, t in enumerate(texts)]
    judged = line_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.quality.gone for r in judged)
    assert all(r.quality.kept == (r.source == "a" or r.doc_id < 30) for r in judged)


def test_lines_on_a_few_percent_of_a_host_go_but_not_those_of_near_copies(spark):
    # made-up notices, menu lines and near copies
    notice, menu = "Read our made-up terms of use before you go on", "Home\nAbout us"
    rows = [f"{_words(30)}\n{_words(30)}" for _ in range(400)]
    rows += [f"{menu}\n{_words(30)}\n{notice}\n{_words(30)}" for _ in range(60)]
    copied = [_words(40).split() for _ in range(3)]
    for k in range(200):
        lines = [list(line) for line in copied]
        lines[k % 3][k % 40] = f"edit{k}"
        rows.append("\n".join(map(" ".join, lines)))
    frame = spark.createDataFrame([(i, t, None, "h") for i, t in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.quality for r in line_quality.judge(frame).collect()}
    assert {i for i, q in got.items() if q.boilerplate_chars} == set(range(400, 460))
    assert {got[i].boilerplate_chars for i in range(400, 460)} == {len(notice) + len(menu) - 1}


def test_repeats_match_a_direct_search(docs):
    rows = docs.collect()
    first: dict[tuple, float] = {}
    for r in rows:
        w = _tokens(r.text)
        for k in range(len(w) - 49):
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, math.inf), math.inf if r.doc_id is None else r.doc_id)
    want = Counter()
    for r in rows:
        w, me = _tokens(r.text), math.inf if r.doc_id is None else r.doc_id
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < me for j in range(50)}
        want[(r.doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    got = repeats.repeats(docs)
    assert got.columns == [*docs.columns, "repeats"]
    assert want == Counter((r.doc_id, *r.repeats, b" ".join(_tokens(r.text))) for r in got.collect())
    assert sum(k[2] for k in want) > 500


def _fingerprint(text: str | None) -> int:
    w = _tokens((text or "").lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return root


def test_simhash_groups_match_all_pairs(docs):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in docs.collect()]
    prints = sorted({f for _, f in rows})
    root = _roots(prints, [p for p in itertools.combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 4])
    smallest: dict[int, int] = {}
    for i, f in rows:
        if i is not None:
            smallest[root[f]] = min(smallest.get(root[f], i), i)
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.groups(docs).collect())
    assert got == Counter((i, f, smallest[root[f]]) for i, f in rows)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    alone, copied, shared = (_words(80) for _ in range(3))
    rows = [(None, alone, 0), (None, copied, 1), (5, copied, 2), (5, copied, 3), (5, shared, 4), (None, "x y", 5), (None, "x y", 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = simhash.keep_first(spark, frame, "")
    assert got.columns == frame.columns
    assert sorted((r.text, r.doc_id or 0) for r in got.collect()) == sorted(
        [(alone, 0), (copied, 5), (shared, 5), ("x y", 0)])


def test_vantage_trees_bring_every_close_pair_together():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = points.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
    both, met = np.concatenate((points, near)), set()
    for mask, radius in simhash.part_masks(4, 4):
        tree = simhash.grow(points & mask, 50)
        for _, at, home in simhash.shards(tree, both & mask, radius):
            inside = set(at.tolist())
            met |= {int(i) % len(points) for i in at[home] if (int(i) + len(points)) % len(both) in inside}
    assert len(met) == len(points)


def test_large_shards_are_cut_without_losing_a_close_pair(monkeypatch):
    rng = np.random.default_rng(4)
    mask = simhash.part_masks(4, 4)[1][0]
    points = rng.integers(0, 1 << 63, 2000, dtype=np.uint64) & ~mask
    near = points.copy()
    for _ in range(4):
        near ^= (np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)) & ~mask
    both = np.unique(np.concatenate((points, near, [1 << 63])))
    home = rng.random(len(both)) < 0.7
    monkeypatch.setattr(simhash, "CELL_SIZE", 500)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 100)
    found, sizes = set(), []
    for at, lives in simhash.cells(both, home, 4, mask):
        sizes.append(len(at))
        close = np.bitwise_count(both[at][:, None] ^ both[at[lives]][None, :]) <= 4
        found |= {(int(at[i]), int(at[lives][j])) for i, j in np.argwhere(close)}
    close = np.bitwise_count(both[:, None] ^ both[home][None, :]) <= 4
    assert found == {(int(i), int(np.flatnonzero(home)[j])) for i, j in np.argwhere(close)}
    assert max(sizes) < len(both) / 2


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_language_model_counts_and_prefers_seen_text(docs):
    role = (docs.doc_id % 5 == 4).cast("int")
    train = 1 - role
    got = interpolation.scores(docs.where("doc_id is not null"), train).collect()
    counts = Counter()
    texts = {i: [*_tokens((t or "").lower()), "end"] for i, t in enumerate(TEXTS)}
    for r in got:
        if r.role:
            counts.update(texts[r.doc_id])
    total = sum(counts.values())
    for r in got:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[r.doc_id])
        assert r.train_tokens == total and math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert r.score < 0 and r.n_tokens == len(texts[r.doc_id])
    assert sum(r.score for r in got if r.role) > sum(r.base_score for r in got if r.role)


def test_mixture_weights_find_the_true_source():
    estimates = np.array([[0.9, 0.1, 0.01], [0.0, 0.2, 0.01]])
    mixture = interpolation.expectation_maximisation(np.array([3, 3]), estimates, np.array([900.0, 1.0]))
    assert mixture[3].argmax() == 0 and np.allclose(mixture.sum(1), 1)


def test_toxic_words_are_learned_and_clean_text_is_left_alone(spark):
    # made-up stand-ins for insults
    rows = [(i, _words(60) + (" zonk blarg" if i % 4 == 0 else "")) for i in range(400)] + [(None, None), (401, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.fit(frame, labels, labels.doc_id % 2 == 0)
    held = {r.doc_id: r.score for r in toxicity.score(frame, model).collect()}
    fresh = {r.doc_id: r.score for r in toxicity.score(
        spark.createDataFrame([(1, _words(80)), (2, _words(80) + " Zonk, blarg!")], "doc_id long, text string"), model).collect()}
    assert len(held) == 402 and all(0 <= s <= 1 for s in held.values())
    assert fresh[1] < 0.5 < fresh[2]


def test_toxic_rows_go_alone(spark, tmp_path):
    # made-up stand-ins for insults
    rows = [(i, _words(60) + (" zonk blarg" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows += [(None, _words(60) + " zonk blarg"), (None, _words(60)), (1, _words(60) + " zonk blarg")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = toxicity.drop_toxic(spark, frame, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if "zonk" not in r[1])


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4], [0, 1, 2], [0, 1, 2], capacity=10) == [0, 1, 0]
    assert packing.best_fit([6, 5, 4], [0, 1, 2], [0, 1, 0], capacity=10) == [0, 1, 1]
    assert packing.best_fit([2, 2, 2], [0, 0, 0], [0, 1, 2], capacity=10, source_limit=2) == [0, 0, 1]


@pytest.mark.parametrize("sources", [1, 3, 100])
def test_sequences_are_full_however_many_sources_there_are(sources):
    sizes = [100] * 2000
    owner = [i % sources for i in range(2000)]
    limits = packing.source_limits(sizes, owner)
    bins = packing.best_fit(sizes, owner, list(range(2000)), source_limit=limits)
    held = Counter(zip(bins, owner, strict=True))
    assert len(set(bins)) == 100 and all(n <= limits[source] for (_, source), n in held.items())


def test_placement_matches_a_plain_search():
    dice = random.Random(8)
    sizes = sorted((dice.randint(0, 60) for _ in range(400)), reverse=True)
    sources, groups = [dice.choice([0, 0, 1, 2, 3]) for _ in sizes], [dice.randint(0, 90) for _ in sizes]
    limits = packing.source_limits(sizes, sources, 100)
    bins = packing.best_fit(sizes, sources, groups, 100, limits)
    held: list[list[int]] = []
    for i, size in enumerate(sizes):
        rooms = [100 - sum(sizes[k] for k in b) for b in held]
        fits = [room for room, b in zip(rooms, held, strict=True) if room >= size and groups[i] not in {groups[k] for k in b}
                and sum(sources[k] == sources[i] for k in b) < limits[sources[i]]]
        if bins[i] == len(held):
            assert not fits
            held.append([])
        else:
            assert rooms[bins[i]] == min(fits)
        held[bins[i]].append(i)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    # made-up texts with one changed word
    long = _words(300)
    rows = [(i, f"{long} {i}" if i < 20 else _words(50), f"s{i % 4}") for i in range(60)] + [(None, None, None), (70, "", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.run_packing(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and len({r.bin_id for r in got if r.doc_id is not None and r.doc_id < 20}) == 20


def test_packed_pieces_give_back_every_text(spark, docs):
    long_text = "\n".join(_words(500) for _ in range(9))
    more = docs.unionByName(spark.createDataFrame([(500, long_text, *["q"] * 5)], SCHEMA))
    rows = packing.pack_texts(spark, more, "").collect()
    assert "".join(r.text for r in sorted((r for r in rows if r.doc_id == 500), key=lambda r: r.piece)) == long_text
    room = Counter()
    for r in rows:
        room[r.bin_id] += r.n_words
    assert max(room.values()) <= packing.CAPACITY and {r.doc_id for r in rows} == {r.doc_id for r in more.collect()}


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (300, 40))
    vectors[10:40] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, rows[20], rows[40], rows[40], rows[41]], "vec_id long, vector array<long>")
    found = [tuple(r) for r in nearest.top_k(frame, frame.vec_id % 20 == 0, 5).collect()]
    got = set(found)
    assert len(found) == len(got)
    want = set()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert got == want


def test_main_text_without_furniture_and_repeated_notices(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav>Menu</nav><div class='site-notice'>N</div>"
            "<div class=story><h1>Title &amp; {0}</h1><p><b>First</b> text\n {0}<br>more<p>Second</div>"
            "<div class=box>Same everywhere</div><footer>F</footer>")
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(20)] + [(30, None, None), (31, "http://b.org", "")]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4].startswith("Title & 4 First text 4 more") and "Same everywhere" not in got[4] and "Menu" not in got[4]
    assert got[30] == got[31] == ""


def test_notices_go_from_pages_without_classes_but_copied_articles_stay(spark):
    # made-up notices in two wordings on the path of the article, and one article at many addresses
    notices = ["We changed our terms", "Our terms have changed"]
    page = "<body><div><p>{}</p></div><div><p>{}</p><p>{}</p></div>"
    texts = [(_words(30), _words(20)) for _ in range(60)]
    texts += [(texts[0][0], texts[0][1])] * 30
    rows = [(i, f"http://a.org/{i}", page.format(notices[i % 2], *t)) for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join(t) for i, t in enumerate(texts)}


def test_notices_go_where_every_page_has_near_copies(spark):
    # made-up articles at six addresses each, every time with another word changed
    page = "<body><div><p>We changed our made-up terms</p></div><div><p>{}</p></div>"
    texts = []
    for i in range(40):
        words = _words(40).split()
        texts += [" ".join([*words[:k], f"edit{i}x{k}", *words[k + 1:]]) for k in range(6)]
    rows = [(i, f"http://a.org/{i}", page.format(t)) for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(texts))


@pytest.mark.parametrize("page, text", [
    ('<div style="overflow: hidden">a</div><p aria-hidden="false">b</p><p title="hidden gem">c', "a b c"),
    ('<div hidden>a</div><p style="display: none">b<p aria-hidden=true>c<p>d', "d"),
    ('<div class="site has-sidebar"><div class="entry-header"><h1>a</h1></div><p>b</div>', "a b"),
    ("<p data-x=it's>a isn't b</p><div class=sidebar>c</div>", "a isn't b"),
    ('<div class="sidebar">nearly all of the text</div><p>a</p>', "nearly all of the text a"),
    ("a < b<br>c &lt;&#233; <a href=/x/>d</a><script>'</p>'</script><!-- e", "a < b c <é d"), (None, ""), ("<p a='b>c", "c")])
def test_markup_is_read_by_its_attributes(page, text):
    assert main_text.text_of(main_text.parse(page)) == text


@pytest.mark.parametrize("part", ["<a ", "<a x=\"", "<a x='\"y", "<!", "<!--", "<p>", "<", "<div></p>"])
def test_reading_time_grows_with_the_length_of_a_page(part):
    def seconds(size: int) -> float:
        begin = time.process_time()
        main_text.parse(part * (size // len(part)) + ">")
        return time.process_time() - begin

    assert seconds(800_000) < 40 * max(seconds(100_000), 0.02)


def test_url_rules_reach_aliases_but_not_allowed_urls(spark):
    rows = [(1, "http://a.org/x", '<link rel="canonical" href="http://b.net/fr/1">'),
            (2, "http://c.org/", "<meta http-equiv=refresh content='0;url=http://a.org/x'>"),
            (3, "https://WWW.example.com/en/1", "<link href=http://b.net/fr/1 rel=canonical>"),
            (4, None, None), (5, "http://example.com", ""), (6, "http://d.org/?a#b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge(pages, url_rules.alias_links(pages)).collect()}
    assert got == {1: ("a.org", None, "block"), 2: ("c.org", None, "block"), 3: ("www.example.com", "www.example.com/en/", "allow"),
                   4: ("", None, "allow"), 5: ("example.com", None, "allow"), 6: ("d.org", None, "allow")}


def test_relative_links_start_from_the_folder_of_their_page(spark):
    cases = [("http://a.org/x/y.html?q=1", link, want) for link, want in [
        ("z.html", "a.org/x/z.html"), ("?p=1", "a.org/x/y.html?p=1"), ("/z", "a.org/z"), ("../z/./w/", "a.org/z/w/"),
        ("../../..", "a.org/"), ("//B.org/z", "b.org/z"), ("https://c.org", "c.org"), ("#top", "a.org/x/y.html?q=1"),
        ("login?next=http://d.org/", "a.org/x/login?next=http://d.org/"), ("mailto:a@b.org", None)]]
    cases += [("http://a.org", "z", "a.org/z"), (None, "z", None)]
    frame = spark.createDataFrame(cases, "url string, link string, want string")
    for r in frame.withColumn("got", url_rules.address(url_rules.resolved(frame.link, frame.url))).collect():
        assert r.got == r.want, r


def test_tables_of_pieces_are_decoded(spark):
    known = segmentation.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    by_bytes = {p: i for i, p in enumerate(known.pieces) if p}
    e = [by_bytes[bytes([b])] for b in "é".encode()]
    a = by_bytes[b"a"]
    rows = [(1, [a, *e], "aé"), (2, [], ""), (3, None, None), (4, [a, None, -5, 10**9, a], "aa"), (5, [e[0]], "\ufffd"), (1, [a], "a")]
    frame = spark.createDataFrame(rows, "doc_id long, pieces array<int>, want string").repartition(3)
    got = segmentation.decoded(frame, known)
    assert got.columns == [*frame.columns, "text"]
    found = got.collect()
    assert len(found) == len(rows) and all(r.text == r.want for r in found)
    assert segmentation.decoded(frame.limit(0), known).count() == 0


def test_decoding_takes_little_memory_for_many_pieces():
    rows, each = 1000, 2000
    ids = np.tile(np.arange(4, dtype=np.int32), rows * each // 4)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * each), pa.array(ids))
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), lists], names=["doc_id", "pieces"])
    tracemalloc.start()
    parts = list(segmentation.with_texts(iter([batch]), pa.array([b"a", "é".encode(), b" c", b""]), 1, "text"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [t for p in parts for t in p.column("text").to_pylist()] == ["aé c" * (each // 4)] * rows
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(rows))
    assert most < 30e6


def test_segmentations_decode_and_do_not_repeat(docs):
    known = segmentation.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    texts = {i: t or "" for i, t in enumerate(TEXTS)} | {None: PASSAGE}
    rows = segmentation.segmentations(docs.dropDuplicates(["doc_id"]), known, 3).collect()
    assert all(segmentation.decode(r.pieces, known) == texts[r.doc_id] and 0 <= r.inclusion <= 1 for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows) > 2 * len(TEXTS)


def test_all_segmentations_of_short_texts_are_found(spark):
    known = segmentation.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    ids = {}
    for i, piece in enumerate(known.pieces):
        if piece:
            ids.setdefault(piece, []).append(i)

    def ways(rest: bytes) -> set[bytes]:
        """Every split of ``rest`` into pieces, as the pieces joined by a bar."""
        return {b"|".join(filter(None, (rest[:n], tail))) for n in range(1, len(rest) + 1) if rest[:n] in ids
                for tail in ways(rest[n:])} if rest else {b""}

    texts = ["é", "the", "中", "a b", "x" * 3000, "\U0001f9ff" * 500]
    rows = segmentation.segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known, 12)
    found = [(r.doc_id, b"|".join(known.pieces[p] for p in r.pieces), r.log_prob) for r in rows.collect()]
    for i, text in enumerate(texts[:4]):
        mine = [way for doc, way, _ in found if doc == i]
        assert len(set(mine)) == len(mine) == min(12, len(ways(text.encode()))) and set(mine) <= ways(text.encode())
        if len(mine) < 12:
            assert abs(sum(math.exp(log) for doc, _, log in found if doc == i) - 1) < 1e-9
    assert all(math.isfinite(log) for *_, log in found) and {doc for doc, *_ in found} == set(range(len(texts)))


def test_segmentation_frequencies_follow_their_probabilities(spark):
    known = segmentation.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    rows = segmentation.segmentations(spark.range(20000).selectExpr("id as doc_id", "'thing' as text"), known, 2).collect()
    first = Counter(tuple(r.pieces) for r in rows if r.sample == 1)
    chance = {tuple(r.pieces): math.exp(r.log_prob) for r in rows}
    assert all(abs(first[way] / 20000 - p) < 5 * math.sqrt(p / 20000) + 1e-3 for way, p in chance.items())
    second = Counter(tuple(r.pieces) for r in rows if r.sample == 2)
    expected = {way: sum(q * p / (1 - q) for other, q in chance.items() if other != way) for way, p in chance.items()}
    assert all(abs(second[way] / 20000 - p) < 5 * math.sqrt(p / 20000) + 1e-3 for way, p in expected.items())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.groups(none).count() == repeats.repeats(none).count() == line_quality.judge(none).count() == 0
    assert interpolation.scores(none, none.doc_id * 0 + 1).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, small_dir):
    names = ["score", "fingerprint", "quality", "repeats", "chunk", "rest", "stats", "_row", "n_words"]
    rows = [(i, f"{_words(60)}\n{_words(30)}", "s", *range(len(names))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    for stage in (toxicity.drop_toxic, line_quality.keep_sound, simhash.keep_first, repeats.cut_repeats):
        kept = stage(spark, docs, small_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect())), stage.__name__
        assert stage(spark, docs.limit(0), small_dir).count() == 0
