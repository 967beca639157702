"""Sharding, archives, licences, passages, quality and near duplicates on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import decontaminate, license_scan, near_dups, quality_model, quality_rules, ranks, sharding, warc
from tablesync.llm.dart_hash import signatures
from tablesync.operators.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def lowered(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    both = sharding.with_shard(sharding.with_shard(docs, "doc_id", sharding.topology(8)), "doc_id", sharding.topology(9), "grown").collect()
    sizes = Counter(r.shard for r in both)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())
    moved = [r for r in both if r.shard != r.grown]
    assert {r.grown for r in moved} == {8} and 0.09 < len(moved) / 20_000 < 0.13


def test_weight_change_moves_keys_only_through_its_subtree(spark):
    tree = {"x": {"r": {0: 1, 1: 1}, "s": {2: 1}}, "y": {"r": {3: 1, 4: 2}}, "z": {"r": {5: 1}}}
    more = {**tree, "y": {"r": {3: 1, 4: 4}}}
    docs = spark.range(5000)
    rows = sharding.with_shard(sharding.with_shard(docs, "id", tree, "a"), "id", more, "b").where("a <> b").collect()
    assert rows and all(r.b in (3, 4) for r in rows)


def test_numbers_have_no_gaps_in_large_and_small_groups(spark):
    rows = [(0 if i % 10 else i, i) for i in range(3000)] + [(0, 7), (0, 7)]
    out = ranks.numbered(spark.createDataFrame(rows, "g long, k long"), ["g"], ["k"], "n", rows_per_bucket=50).collect()
    groups: dict = {}
    for r in out:
        groups.setdefault(r.g, []).append(r.n)
    assert len(out) == len(rows) and all(sorted(n) == list(range(len(n))) for n in groups.values())


PAGES = [(1, "http://a/1", "<p>x</p>"), (2, None, "<p>x</p>"), (2, "http://a/\n é", "<p>x</p>"), (3, "u", None), (4, "u", ""), (None, "u", "é" * 200_000), (6, "u", "only\r\n\r\nonce")]


def test_archives_read_back_as_written(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2).cache()
    found = warc.read_archives(spark, *warc.write_archives(pages)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == Counter(
        (k, len(b := (h or "").encode()), base64.b32encode(hashlib.sha1(b).digest()).decode()) for k, _, h in PAGES)
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in found)
    assert kinds == Counter([(2, "response", None), (2, "revisit", 2), (1, "revisit", 2), (4, "response", None), (3, "revisit", 4), (None, "response", None), (6, "response", None)])
    assert warc.read_archives(spark, *warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_records_are_refused():
    record = warc.record_bytes(1, "1", "u", b"payload", "2024-01-01T00:00:00Z", None)
    two = list(warc.read_records(io.BytesIO(record + record), keep_payload=True))
    assert [r.payload for r in two] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-9])))
    import gzip

    # A payload deliberately changed for this test, with its length kept.
    changed = gzip.compress(gzip.decompress(record).replace(b"payload", b"PAYLOAD"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(changed)))


def test_licences_equal_a_scan_of_the_words(spark, odd_rows, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(20 + i, " ".join(rng.choice(["under the MIT license", "Apache License, Version 2", "cc-by nc", prose(rng, 2), "under the mit", "license"]) for _ in range(30)), "en", "a", 1) for i in range(20)]
    notice = license_scan.NOTICES[0][1].replace("without restriction", "without any kind of restriction")
    rows.append((50, f"{prose(rng, 40)} {notice} {prose(rng, 9)}", "en", "a", 1))
    found = {(r.doc_id, r.n_words): r for r in license_scan.license_labels(odd_docs.unionAll(spark.createDataFrame(rows, DOCS))).collect()}
    for key, text, *_ in odd_rows + rows:
        words, places, labels = lowered(text), [], set()
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            own = [i for i in range(len(words)) if words[i : i + len(p)] == p]
            places += own
            labels |= {label} if own else set()
        r = found[key, len(words)]
        assert (r.n_base, r.first_word, r.last_word, r.base_labels) == (len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [r.labels for k, r in found.items() if k[0] == 50] == ["mit"]
    assert license_scan.license_labels(no_docs).count() == 0


def test_each_notice_has_its_own_label_only(spark):
    rng = random.Random(15)
    notices = license_scan.NOTICES
    rows = [(i, f"{prose(rng, 30)} {notice} {prose(rng, 30)}", "en", "a", 1) for i, (_, notice) in enumerate(notices)]
    rows.append((100, " ".join(notice for _, notice in notices), "en", "a", 1))
    found = {r.doc_id: r.labels for r in license_scan.license_labels(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: label for i, (label, _) in enumerate(notices)}, 100: ",".join(sorted({label for label, _ in notices}))}


def test_passages_equal_a_scan_of_the_windows(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(2)
    items = [(i, prose(rng, 25)) for i in range(6)] + [(6, "very short item"), (7, ""), (8, None), (None, prose(rng, 12)), (9, "a a a a a a a a a a a a")]
    rows = []
    for i in range(30):
        own = rng.choice(items[:6])[1].split()
        a = rng.randint(0, 20)
        rows.append((100 + i, f"{prose(rng, 20)} {' '.join(own[a : a + rng.randint(5, 25)]).upper()}, {prose(rng, 5)} {rng.choice(['very short, item', 'a ' * 14, 'x'])}", "en", "a", 1))
    docs = odd_docs.unionAll(spark.createDataFrame(rows, DOCS))
    found = Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    expected = Counter()
    for key, text, *_ in odd_rows + rows:
        words, hit, of = lowered(text), set(), set()
        at: dict = {}
        for i, w in enumerate(words):
            at.setdefault(w, []).append(i)
        for item, phrase in items:
            p = lowered(phrase)
            k = min(10, len(p))
            for a in range(len(p) - k + 1 if p else 0):
                for i in at.get(p[a], []):
                    if words[i : i + k] == p[a : a + k]:
                        hit |= set(range(i, i + k))
                        of.add(item)
        listed = ",".join(sorted(str(i) for i in of if i is not None))
        expected[key, len(words), len(hit), len(of), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)] += 1
    assert found == expected
    assert decontaminate.contamination(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontaminate.contamination(odd_docs, spark.createDataFrame([], "item_id long, text string")).where("contaminated").count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x green y y blue"), (2, "red green"), (3, "blue green red"), (4, "red x x x green blue")], "doc_id long, text string")
    index = decontaminate.build_index(docs)
    found = decontaminate.find_passages(index, spark.createDataFrame([(1, "red green blue")], "item_id long, text string"), gap=2).collect()
    assert [[(s.start, s.stop) for s in r.spans] for r in found] == [[(0, 6)]]


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        text, good = prose(rng, rng.randint(5, 120)), i % 3 > 0
        if not good:  # noise made up for this test
            text = rng.choice([text.upper() + "!!", " ".join(f"{w}***" for w in text.split()), " ".join(w for w in text.split()[:6] for _ in range(9))])
        rows.append((i, text, "en", "a", 1, int(good)))
    table = spark.createDataFrame(rows, f"{DOCS}, quality int")
    labels = table.select("doc_id", "quality")
    model = quality_model.train(table.drop("quality"), labels)
    out = quality_model.scored(table, model).where(quality_model.held_out(F.col("doc_id"))).collect()
    assert len(out) > 200 and np.mean([(r.score >= 0.3) == bool(r.quality) for r in out]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality_model.scored(odd_docs, model).collect())
    assert quality_model.scored(no_docs, model).count() == 0
    assert quality_model.train(no_docs, labels).score(np.zeros((1, 18))).tolist() == [0.5]


def plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def test_rule_counts_and_boilerplate(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(6)
    footer = "all rights reserved by the owner of this site"
    body = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(100 + i, f"{prose(rng, 40)}\n{footer}", "en", "h", 1) for i in range(60)]
    rows += [(200, f"{footer}\nsee below", "en", "h", 1), (201, f"{footer}\nsee below", "en", "other", 1)]
    rows += [(300 + i, f"{body}\n{prose(rng, 3)}", "en", "h", 1) for i in range(80)]
    rows += [(500, "a b c d e f\n\n a b c d e f\na b c d e f\n#x | y", "en", "h", 1)]
    found = quality_rules.judged(odd_docs.unionAll(spark.createDataFrame(rows, DOCS))).collect()
    counts = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert counts == Counter((k, *plain_counts(t)) for k, t, *_ in odd_rows + rows)
    kept = {r.doc_id: r.kept for r in found}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert not kept[200] and kept[201], "only the host where the line is common"
    assert all(kept[100 + i] for i in range(60)) and all(kept[300 + i] for i in range(80)), "copies do not make lines common"
    assert quality_rules.judged(no_docs).count() == 0 and quality_rules.cleaned(no_docs).count() == 0


def test_every_template_line_of_a_page_is_boilerplate(spark):
    rng = random.Random(12)
    template = [prose(rng, 8) for _ in range(5)]
    rows = [(i, "\n".join([*template[:3], prose(rng, 9), *template[3:]]), "en", "h", 1) for i in range(120)]
    rows += [(200 + i, "\n".join(template[:2] * 2), "en", "h", 1) for i in range(150)]
    found = quality_rules.judged(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id < 200, r.n_boilerplate_words) for r in found} == {(True, 40), (False, 32)}


def test_lines_of_any_length_are_boilerplate(spark):
    rng = random.Random(13)
    notice, menu = prose(rng, 70), prose(rng, 4)
    rows = [(i, f"{prose(rng, 90)}\n{notice}", "en", "h", 1) for i in range(60)]
    rows += [(100 + i, "\n".join(f"{menu}\n{prose(rng, 20)}" for _ in range(13)), "en", "h", 1) for i in range(60)]
    found = quality_rules.judged(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id < 100, r.n_boilerplate_words, r.kept) for r in found} == {(True, 70, True), (False, 52, True)}


def test_kept_texts_lose_their_boilerplate(spark, odd_docs):
    rng = random.Random(14)
    head, foot = "Home  | About | é", "All rights reserved"
    own = {i: f"{prose(rng, 20)}\n\n{prose(rng, 20)}" for i in range(100, 160)}
    rows = [(i, f"{head}\n{head.upper().replace('É', 'é')}\n{t[:60]}\n{foot}\n{t[60:]}\n{foot}", "en", "h", 1) for i, t in own.items()]
    rows += [(200, f"{own[100]}\n{foot}\n", "en", "h", 1), (201, f"{own[101]}\n{foot}", "en", "other", 1), (202, "\n".join([head, foot] * 2), "en", "h", 1)]
    docs = odd_docs.unionAll(spark.createDataFrame(rows + rows[:1], DOCS))
    out = quality_rules.cleaned(docs)
    assert out.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in out.where("doc_id >= 100").collect())
    expected = Counter({(i, f"{t[:60]}\n{t[60:]}"): 1 for i, t in own.items()})
    expected[100, f"{own[100][:60]}\n{own[100][60:]}"] += 1
    assert found == expected + Counter([(200, f"{own[100]}\n"), (201, f"{own[101]}\n{foot}")])


@pytest.mark.parametrize("weighted", [False, True])
def test_signatures_agree_as_often_as_sets_are_similar(weighted):
    rng = np.random.default_rng(1)
    agree, true = [], []
    for share in np.linspace(0.2, 0.95, 40):
        all_ = rng.integers(1, 2**63, 200, dtype=np.uint64)
        weight = rng.uniform(0.1, 3, 200) if weighted else np.ones(200)
        both = rng.random(200) < share
        one, two = both | (rng.random(200) < 0.5), both.copy()
        two |= ~one
        rows = signatures(np.concatenate([all_[one], all_[two]]), np.concatenate([weight[one], weight[two]]), np.repeat([0, 1], [one.sum(), two.sum()]), 2, 256)
        agree.append((rows[0] == rows[1]).mean())
        true.append(weight[one & two].sum() / weight[one | two].sum())
    assert abs(np.mean(np.array(agree) - true)) < 0.015 and np.abs(np.array(agree) - true).max() < 0.15


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(90, 100)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 90 for i in range(90, 101)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_sets(text, k=5):
    """Runs of k words, each numbered by how often it stood before."""
    w, seen = lowered(text), Counter()
    found = set()
    for i in range(max(1, len(w) - k + 1) if w else 0):
        run = tuple(w[i : i + k])
        found.add((run, seen[run]))
        seen[run] += 1
    return found


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b)


def test_large_group_below_the_threshold_gives_few_links(spark, monkeypatch):
    """Texts that all resemble each other but hardly ever enough, dealt to blocks of few texts."""
    monkeypatch.setattr(near_dups, "BLOCK", 40)
    rng = random.Random(16)
    shared = prose(rng, 100)
    texts = {i: f"{shared} {prose(rng, 20 if i % 20 else 5)}" for i in range(300)}
    sets = {i: shingle_sets(t) for i, t in texts.items()}
    found = near_dups.near_duplicates(spark.createDataFrame([(i, t, "en", "a", 1) for i, t in texts.items()], DOCS)).collect()
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if similar(sets[i], sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert {r.doc_id: r.class_id for r in found} == root and len(set(root.values())) > 1

    rows = [(1, i, i, True, i > 0, 8, 8) for i in texts]
    dealt = near_dups._dealt(spark.createDataFrame(rows, "group long, text_hash long, root long, one boolean, two boolean, ones long, twos long"))
    own = near_dups.word_sets(spark.createDataFrame(list(texts.items()), "text_hash long, text string"), spark.createDataFrame([(i,) for i in texts], "text_hash long"))
    links = near_dups._links(dealt, own, 0.8).collect()
    assert links and all(similar(sets[r.a], sets[r.b]) for r in links)
    per_task = near_dups._links(dealt.where("i = 0 and j = 0"), own, 0.5)
    assert per_task.count() < dealt.where("i = 0 and j = 0").count(), "all are similar at 0.5, yet links stay fewer than texts"


def test_classes_equal_all_pairs(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(9)
    rows, key = [], 100
    for _ in range(25):
        words = prose(rng, 150).split()
        for _ in range(rng.randint(1, 6)):
            own = words[:]
            for _ in range(rng.randint(0, 8)):
                own[rng.randrange(150)] = "changed"
            rows.append((key, " ".join(own), "en", "a", 1))
            key += 1
    everything = odd_rows + rows
    sets = [shingle_sets(t) for _, t, *_ in everything]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (everything[i][1] or "") == (everything[j][1] or "") or (a and b and similar(a, b)):
                root[find(i)] = find(j)
    docs = odd_docs.unionAll(spark.createDataFrame(rows, DOCS))
    classes: dict = {}
    for r in near_dups.near_duplicates(docs).collect():
        classes.setdefault(r.class_hash, []).append(r.doc_id)
    expected: dict = {}
    for i, row in enumerate(everything):
        expected.setdefault(find(i), []).append(row[0])
    assert Counter(tuple(sorted(g, key=str)) for g in classes.values()) == Counter(tuple(sorted(g, key=str)) for g in expected.values())
    left = near_dups.deduplicated(docs)
    assert left.columns == docs.columns and left.count() == len(expected)
    assert near_dups.near_duplicates(no_docs).count() == 0 and near_dups.deduplicated(no_docs).count() == 0


def test_segment_looks_up_only_phrases_it_can_hold():
    """Phrases found by their rarest word equal those of a search through all."""
    rng = np.random.default_rng(3)
    numbers = np.sort(rng.choice(1 << 40, 400, replace=False)).astype(np.uint64)
    text, items = rng.integers(0, 60, 3000), rng.integers(0, 400, 2000)
    items[100:130], items[500:520] = text[50:80], text[2980:]
    order = np.argsort(text, kind="stable")
    terms, counts = np.unique(text, return_counts=True)
    segment = decontaminate.Segment(numbers[terms], counts, order, np.array([0, 1000, 3000]))
    windows = np.lib.stride_tricks.sliding_window_view(items, 5)
    listed = decontaminate.Phrases(windows, np.arange(len(windows)), np.bincount(items, minlength=400))
    held = segment.term(numbers)
    some = listed.within(held)
    phrase, start = segment.phrases(held[listed.words[some]])
    places = {}
    for a in [*range(996), *range(1000, 2996)]:
        places.setdefault(tuple(text[a : a + 5]), []).append(a)
    assert sorted(zip(listed.items[some[phrase]].tolist(), start.tolist())) == [(i, a) for i, w in enumerate(windows.tolist()) for a in places.get(tuple(w), [])]
    assert len(phrase) >= 42 and len(some) < len(windows) / 10
