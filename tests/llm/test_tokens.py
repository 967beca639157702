"""Token ids, packed files, packing and token counts against the libraries and brute force."""

from __future__ import annotations

import io
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import id_files, packing, token_counts, token_ids
from tablesync.llm.words import texts_of


@pytest.fixture(scope="module")
def spec():
    return token_ids.tokenizer_file()


def ids_of(spec, text):
    ids = token_ids.encoder(spec).tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    return np.array(ids, "<u4")


def test_ids_equal_the_librarys_on_mixed_signs(spec):
    rng = random.Random(1)
    parts = ["'", "'s", "'ll", "a", "Bc", "é", "É", "ß", "...", "*", "5", "12", "…", "́", "×", " ", "\n", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "İ", "中", "😀", "\x1c", "\x00", "!'", "K", "½", "_", "\x7f", "ſ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    own = token_ids.encoder(spec)
    for group in texts_of(pa.array(texts)):
        ids, bounds = own.encode(group)
        for i in range(len(group)):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == own.tokenizer.encode(texts[group.first + i], add_special_tokens=False).ids, texts[group.first + i]


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 32])
def test_packed_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = id_files.pack_bits(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (id_files.unpack_bits(data, bits, 1001) == ids).all()


def test_id_file_gives_any_range():
    ids = np.random.default_rng(0).integers(0, 5000, 3 * id_files.BLOCK + 7).astype(np.uint32)
    held = io.BytesIO()
    held.close, kept = (lambda: None), held
    writer = id_files.IdWriter(held, 13)
    for part in np.array_split(ids, 9):
        writer.add(pa.array([1]), part, np.array([len(part)]))
    writer.close()
    reader = id_files.IdReader(pa.BufferReader(kept.getvalue()))
    for a, b in [(0, 5), (id_files.BLOCK - 1, id_files.BLOCK + 1), (100, len(ids)), (9, 9)]:
        assert (reader.read(a, b) == ids[a:b]).all()
    assert reader.lengths.sum() == len(ids)


def test_id_files_hold_all_documents_in_order(spec, odd_docs, odd_rows, no_docs):
    found = id_files.read_documents(odd_docs, *id_files.write_ids(odd_docs, spec)).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((k, len(i := ids_of(spec, t)), zlib.crc32(i.tobytes())) for k, t, *_ in odd_rows)
    start = 0
    ordered = sorted(found, key=lambda r: r.start)
    for r in ordered:
        assert r.start == start
        start += r.n_tokens
    keys = [r.doc_id for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert id_files.read_documents(no_docs, *id_files.write_ids(no_docs, spec)).count() == 0


def test_packing_places_every_id_once(spec, odd_docs, odd_rows, no_docs):
    pieces = packing.pack_documents(odd_docs, spec).collect()
    expected = Counter()
    for key, text, *_ in odd_rows:
        ids = ids_of(spec, text)
        for a in range(0, len(ids), 4096):
            expected[key, a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096].tobytes()), len(ids)] += 1
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(no_docs, spec).count() == 0


@pytest.mark.parametrize("sequence", [7, 300, 1000, 1003, 5000])
def test_any_sequence_length_packs(spec, odd_docs, sequence):
    used = defaultdict(list)
    for p in packing.pack_documents(odd_docs, spec, sequence=sequence).collect():
        used[p.sequence_id].append((p.offset, p.length))
    assert sorted(used) == list(range(len(used)))
    for own in used.values():
        ends = [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= sequence


def test_plan_covers_all_pieces_with_little_padding():
    rng = np.random.default_rng(5)
    need = np.bincount(np.minimum(256, rng.lognormal(3.5, 0.8, 20_000).astype(int) + 1), minlength=257)
    plan = packing.plan_sequences(need)
    assert (sum(times * pattern for times, pattern in plan) == need).all()
    assert all((pattern * np.arange(257)).sum() <= 256 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= 1.01 * (need * np.arange(257)).sum() / 256 + 1
    assert packing.plan_sequences(np.zeros(257, int)) == []


def best_split(word, scores, unknown):
    """Plain recursion over all segmentations."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        own = len(word[end - 1].encode())
        options = [(best[end - 1][0] + unknown * own, best[end - 1][1] + own)]
        options += [(best[a][0] + scores[word[a:end]], best[a][1] + 1) for a in range(end) if word[a:end] in scores]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(word)][1]


def test_token_counts_equal_a_full_search(odd_docs, odd_rows, no_docs):
    scores = token_counts.unigram_scores()
    unknown = min(scores.values()) - 10
    separators = " \t\n\x0b\x0c\r"
    expected = Counter()
    for key, text, *_ in odd_rows:
        words = [w for w in "".join(" " if c in separators else c for c in text or "").split(" ") if w]
        expected[key, len(words), sum(best_split(token_counts.WORD_START + w, scores, unknown) for w in words)] += 1
    assert Counter(map(tuple, token_counts.count_tokens(odd_docs, scores).collect())) == expected
    assert token_counts.count_tokens(no_docs, scores).count() == 0
