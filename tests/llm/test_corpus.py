"""Operators over the whole corpus: brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents, prose

from tidewatch.llm import archives, components, decontamination, line_templates, mixing, near_duplicates


def _sets(texts, size):
    out = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return out


def _groups(nodes, linked):
    """The smallest reachable node of each."""
    group = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "ASKING", 3)
    monkeypatch.setattr(near_duplicates, "ANSWERING", 5)
    rng = random.Random(5)
    texts = dict(ODD) | {1000: "Ab C", 1001: "ab\tc", 1002: "ab c d"}
    base = prose(0, 120).split()
    for i in range(90):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    texts |= {i: prose(i, 60) for i in range(100, 130)} | {130: prose(100, 60)}
    sets = _sets(texts, 4)
    ids = [i for i in sets if sets[i]]
    linked = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = _groups(texts, linked)
    found = near_duplicates.near_duplicates(documents(spark, texts), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), groups[i], groups[i] == i) for i in texts}


def test_one_near_duplicate_stays(spark):
    docs = documents(spark, {1: prose(1, 50), 2: prose(1, 50), 3: None, 4: prose(2, 50)})
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_similarities_that_would_be_missed_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(documents(spark, {1: "a"}), percent=60)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    links = [(a, b) for a, b in links if a != b]
    expected = _groups({x for link in links for x in link}, links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected


def test_benchmark_passages_match_trying_every_place(spark, monkeypatch):
    items = {"1": prose(1, 40), "2": "Short item", "3": prose(3, 12), "4": "", "5": None, "6": "one", "7": prose(1, 40)}
    texts = dict(ODD) | {1: "x " + items["1"].upper() + " y", 2: "a short. ITEM here", 3: prose(3, 11), 4: prose(9, 50), 5: "One two one", 6: "shorter item"}
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    expected = {}
    for i, text in texts.items():
        words, hit, owners = plain(text), set(), set()
        for item, passage in items.items():
            found = plain(passage)
            size = min(10, len(found))
            windows = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if size else set()
            for k in range(len(words) - size + 1 if size else 0):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    owners.add(item)
        expected[i] = (len(words), len(hit), sorted(owners))
    for pass_bytes in (decontamination.PASS_BYTES, 200):
        monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
        found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
        assert {r.doc_id: (r.leak.n_words, r.leak.n_hit, r.leak["items"]) for r in found} == expected
    docs = documents(spark, texts)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[1]}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_recurring_lines_go_and_copies_stay(spark):
    texts = dict(ODD)
    for i in range(30):
        own = [prose(1000 * i + k, 30) for k in range(4)]
        own.insert(i % 5, f"Posted on 12 May {i} by user{prose(i, 1)} in the forum for all members")
        texts[i] = "\n".join(own)
    copied = "\n".join(prose(77_000 + k, 25) for k in range(6))
    texts |= {100 + i: copied for i in range(25)} | {200 + i: copied + f"\nthe end of this copy number {i}" for i in range(25)}
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert set(found) == set(texts)
    for i in range(30):
        assert found[i].n_dropped == 1 and found[i].n_lines == 5
        assert found[i].text == "\n".join(x for x in texts[i].split("\n") if not x.startswith("Posted"))
    for i in [*ODD, *range(100, 125), *range(200, 225)]:
        assert found[i].text == texts[i] or i >= 200 and found[i].text == copied, i
    assert line_templates.drop_recurring_lines(documents(spark, texts).limit(0)).count() == 0


def test_recurring_blocks_go_with_all_their_lines(spark):
    footer = ["read more about this site below", "all texts are kept by the editors", "write to us at any time"]
    own = {i: [prose(1000 * i + k, 40) for k in range(3)] for i in range(30)}
    texts = {i: "\n".join([own[i][0], "", footer[0], "", *own[i][1:], *footer]) for i in own}
    for row in line_templates.drop_recurring_lines(documents(spark, texts)).collect():
        assert row.text == "\n".join([own[row.doc_id][0], "", "", *own[row.doc_id][1:]])


def test_near_copies_do_not_protect_a_recurring_line(spark):
    shared = "this line stands in many unrelated texts"
    texts = {i: f"{prose(i, 60)}\n{shared}\n{prose(500 + i, 60)}" for i in range(20)}
    copied = [prose(9000 + k, 50) for k in range(4)]
    for i in range(100, 220):
        words = " \n ".join([*copied[:2], shared, *copied[2:]]).split(" ")
        words[i % 40] = f"changed{prose(i, 2).replace(' ', '')}"
        texts[i] = " ".join(words).replace(" \n ", "\n")
    for row in line_templates.drop_recurring_lines(documents(spark, texts)).collect():
        assert row.text == "\n".join(x for x in texts[row.doc_id].split("\n") if x != shared)


def test_long_passages_need_few_places(spark):
    long, short = prose(1, 60), prose(2, 12)
    texts = {i: "\n".join([prose(10 + i, 90), *([long] if i < 2 else []), short, prose(20 + i, 90)]) for i in range(5)}
    copied = [prose(40 + k, 60) for k in range(5)]
    texts |= {100 + i: "\n".join([*copied, f"{prose(60 + i, 4)} ends this copy"]) for i in range(5)}
    for row in line_templates.drop_recurring_lines(documents(spark, texts)).collect():
        assert row.text == "\n".join(x for x in texts[row.doc_id].split("\n") if x != long)


def test_short_lines_need_more_places(spark):
    footers = {"share this page now": 20, "more texts here": 40}
    for count in (19, 20, 40):
        texts = {i: "\n".join([prose(100 + i, 50), *footers, "", prose(900 + i, 50)]) for i in range(count)}
        gone = {line for line, needed in footers.items() if count >= needed}
        for row in line_templates.drop_recurring_lines(documents(spark, texts)).collect():
            assert row.text == "\n".join(x for x in texts[row.doc_id].split("\n") if x not in gone)


def test_footer_goes_from_pages_that_hold_little_else(spark):
    footer = [prose(k, 8) for k in range(7)]
    texts = {i: "\n".join([prose(100 + i, 20), *footer]) for i in range(40)}
    for row in line_templates.drop_recurring_lines(documents(spark, texts)).collect():
        assert row.text == prose(100 + row.doc_id, 20)


def test_most_copies_are_recognised(spark):
    texts = {}
    for group in range(60):
        words = prose(group, 200).split()
        for copy in range(5):
            # One stretch of words differs; four fifths of all shingles of five words stay.
            at = (37 * copy) % 160
            texts[10 * group + copy] = " ".join([*words[:at], *prose(7000 + 10 * group + copy, 9).split(), *words[at + 9 :]])
    docs = documents(spark, texts)
    copies = line_templates._copies(docs, "text")
    found = docs.join(copies, F.xxhash64("text") == F.col("text_key")).groupBy(F.floor(F.col("doc_id") / 10).alias("g"), "original").count()
    largest = found.groupBy("g").agg(F.max("count").alias("n")).agg(F.sum("n")).first()[0]
    assert largest >= 0.9 * len(texts)


@pytest.mark.parametrize("sizes", [{"a": 90, "b": 60, "c": 7, None: 3}, {"a": 5}, {"a": 1, "b": 200}])
def test_mix_keeps_all_rows_and_stays_within_a_block(spark, sizes):
    rows = [(i, source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 3, "b": 2}
    found = mixing.mix_sources(docs, weights, block_rows=2).collect()
    assert sorted((str(r.source), r.doc_id) for r in found) == sorted((str(s), i) for i, s in rows)
    assert [r.mix_position for r in found] == sorted({r.mix_position for r in found})
    blocks = list({r.mix_slot: r.source for r in found}.items())
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    share = {s: weights.get(s, 1) / sum(weights.get(x, 1) for x in sizes) for s in sizes}
    lasting = int(min(sizes[s] // 2 // weights.get(s, 1) for s in sizes)) * sum(weights.get(x, 1) for x in sizes)
    for t in range(1, lasting + 1):
        for source in sizes:
            assert abs(sum(s == source for _, s in blocks[:t]) - t * share[source]) < 1


def test_mix_of_many_sources_stays_within_a_block(spark):
    weights = {f"s{k}": 1 + k % 4 for k in range(300)}
    rows = [(i, s) for s, w in weights.items() for i in range(8 * w)] + [(i, "s0") for i in range(8, 500)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=2).collect()
    assert sorted((r.source, r.doc_id) for r in found) == sorted((s, i) for i, s in rows)
    assert [r.mix_position for r in found] == sorted({r.mix_position for r in found})
    blocks = list({r.mix_slot: r.source for r in found}.items())
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    total, seen = sum(weights.values()), dict.fromkeys(weights, 0)
    for t, (_, source) in enumerate(blocks[: 4 * total], 1):
        seen[source] += 1
        assert all(abs(seen[s] * total - t * w) < total for s, w in weights.items())


def test_mix_of_nothing_and_wrong_weights(spark):
    docs = documents(spark, {1: "a"})
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s": 0})


def test_archives_return_what_was_written(spark):
    long, split = "é" * 700, "<p>\r\n\r\nWARC/1.1\r\n" * 100
    html = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: split, 7: long + "x", 8: split, 9: ""}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://b.a.com/{i % 3} x\n", t) for i, t in html.items()], "page_id long, url string, html string")
    rows = archives.archive_pages(pages).collect()
    assert len(rows) == len(html)
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", {1: 2, 6: 8}[r.page_id]) if r.page_id in (1, 6) else ("response", None))
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    assert archives.archive_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("runs", [[], [[]], [[1, 3], [], [2, 2, 9], [0], [4]], [[5]] * 7])
def test_loser_tree_merges_like_sorting(runs):
    merged = list(archives.LoserTree([iter([(x,) for x in run]) for run in runs]))
    assert merged == sorted((x,) for run in runs for x in run)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = {i: prose(i, 80) for i in range(20)} | {20: prose(1, 80), 21: "intro " + prose(500, 40), 22: None}
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(text is null, null, 'en') lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(500, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(20))
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_position"]
