"""Hashes, tokens, coder, packing and token files against plain versions and exact round trips."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfspark.llm import coder, fingerprints, languages, packing, texts, token_files, tokens
from shelfspark.llm.scratch import Scratch
from tests.llm.conftest import invented


def test_shingles_are_equal_where_words_are():
    column = pa.array([None, "", "a b", "x a  b c d e", "a b c\nd\te f", "a b c d e"])
    values, starts = texts.shingles(*texts.words(column)[:2])
    sets = [set(values[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    assert [len(s) for s in sets] == [0, 0, 1, 2, 2, 1]
    assert sets[5] < sets[3] and sets[5] < sets[4]


def test_encoder_equals_whole_text_encoding():
    own = tokens.Encoder(tokens.vocabulary_text())
    plain = Tokenizer.from_file(tokens.default_vocabulary())
    rows = ["don't  x's ''s !'s a1b2 ,b .c", " \n a ", "a ", "b", " ", "é è\n\n  z 你好　ab 🙂", "<|endoftext|>", "", invented(5, 300)]
    for _ in range(2):  # the second time from memory
        ids, starts = own(pa.array([None, *rows]))
        got = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert got == [[0], *([*plain.encode(r, add_special_tokens=False).ids, 0] for r in rows)]


def test_encoder_with_markers_and_little_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    plain, encode = Tokenizer.from_file(tokens.default_vocabulary()), tokens.Encoder(tokens.vocabulary_text())
    for k in range(12):  # made-up texts, some with the marker that ends a document
        rows = [invented(k, 30), f"a <|endoftext|> b{k}", "", None, "<|endoftext|>", f"{invented(k + 1, 20)} it's <|endoftext|><|endoftext|>x", "<|endoftext", invented(k // 2, 40)]
        ids, starts = encode(pa.array(rows, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [[*plain.encode(r or "", add_special_tokens=False).ids, 0] for r in rows]


def test_letters_of_all_planes():
    assert not len(languages.grams("\U0001f642 12 \U0001f680!")[0]) and len(languages.grams("\U00020000")[0])


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(3000)), [4294967295, 1] * 40])
def test_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (coder.decode(coder.encode(ids)) == ids).all()


def test_coder_round_trip_of_random_ids_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 20_000).clip(max=50_000).astype(np.uint32)
    data = bytearray(coder.encode(ids))
    assert (coder.decode(bytes(data)) == ids).all() and len(data) < 3 * len(ids)
    data[-100] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(data))


def test_token_files_hold_all_ids_in_order(spark, odd_documents, no_documents):
    path = f"{Scratch(spark, 'test').root}/ids"
    token_files.write_token_files(odd_documents, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokens.default_vocabulary())
    want = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in odd_documents.collect()))
    assert [-1 if r.doc_id is None else r.doc_id for r in rows] == [k for k, _ in want]
    start = 0
    for r, (_, text) in zip(rows, want):
        assert r.start == start and r.ids == [*plain.encode(text, add_special_tokens=False).ids, 0]
        start += len(r.ids)
    sums = {(r.start, r.ids_crc32) for r in token_files.token_checksums(spark, path).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in rows}
    token_files.write_token_files(no_documents, path + "-none")
    assert token_files.token_checksums(spark, path + "-none").count() == 0


@pytest.mark.parametrize("histogram", [{}, {5: 1}, {10: 7}, {3: 5, 7: 5, 10: 2}, {6: 4, 5: 3, 4: 4, 1: 1}])
def test_combinations_use_every_piece_once(histogram):
    found = packing.combinations(histogram, 10, 20)
    used = Counter()
    for combination, n in found:
        assert n > 0 and sum(length * k for length, k in combination.items()) <= 10
        for length, k in combination.items():
            used[length] += n * k
    assert used == Counter(histogram)
    if histogram == {3: 5, 7: 5, 10: 2}:
        assert sum(n for _, n in found) == 7


def test_packed_pieces_fill_sequences_without_gaps(odd_documents, no_documents):
    rows = packing.packed(odd_documents).collect()
    by: dict[int, list] = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= packing.CAPACITY
    assert len(by) <= 1 + -(-sum(r.length for r in rows) // packing.CAPACITY)
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 7)
    assert all(b[1] == a[1] + a[2] and b[2] == packing.CAPACITY for a, b in zip(long, long[1:]))
    assert packing.packed(no_documents).count() == 0


def test_fingerprints_of_edited_texts(odd_documents, no_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(text, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        half = len(text[a]) // 2
        assert rows[a].edited_sha256 == hashlib.sha256((text[a][:len(text[a]) - half] + text[b][:half]).encode()).hexdigest()
        assert rows[a].n_chars == len(text[a]) and 0 <= rows[a].near_edited <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1
    assert rows[3].fingerprint == rows[4].fingerprint == rows[5].fingerprint
    assert fingerprints.compare_with_next(odd_documents).count() == odd_documents.count()
    assert fingerprints.compare_with_next(no_documents).count() == 0


def test_fingerprint_classes(odd_documents, no_documents):
    classes = {r.doc_id: r.class_id for r in fingerprints.near_duplicates(odd_documents).collect()}
    assert [classes[k] for k in range(7)] == [0, 0, 0, 3, 4, 5, 6]
    assert fingerprints.near_duplicates(no_documents).count() == 0


def test_fingerprint_classes_among_texts_of_one_template(spark):
    template = invented(800, 400)
    rows = [(k, f"{template} {invented(1000 + k, 60)}") for k in range(100)]  # alike at 0.77
    rows += [(k, f"{template} {invented(900 + k // 2, 20)} {invented(1000 + k, 40)}") for k in range(100, 140)]  # pairs at 0.84
    got = {r.doc_id: r.class_id for r in fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k if k < 100 else k - k % 2 for k in range(140)}
