"""Packing and the token store by exact round trips, vectors by brute force, classifiers by texts they haven't seen."""
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool.llm import embedding_dedup, learning, packing, quality, token_store, toxicity
from tidepool.workspace import run_dir

DOCS = "doc_id long, text string"


def texts(draw, count=60):
    """Made-up texts with odd white space, marks, other alphabets and special tokens as plain text."""
    odd = [None, "", " ", "  two  spaces ", "tab\tand\r\nlines\n\n\nend ", "<|endoftext|> <|startoftext|>", "don't you're 12,345.67", "日本語 текст emoji 🎉🎉", "a" * 3000]
    parts = ["word", "Word,", "ÜBER", "naïve!", "x1", "...", "\n", "the", "end.\nNew", "foo|bar"]
    return odd + [" ".join(draw.choice(parts) for _ in range(draw.randint(0, 900))) for _ in range(count)]


def ids_of(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def packed_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_packing(table):
    rows = [(i * 31 % 997, t) for i, t in enumerate(texts(random.Random(1)))]
    wanted = {i: ids_of("word_bpe_49k.json", t, 1) for i, t in rows}
    got = packing.packed(table(rows, DOCS)).collect()
    documents, sequences = {}, {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(packed_ids(wanted[r.doc_id][r.start:r.start + r.length]))
        assert r.doc_tokens == len(wanted[r.doc_id])
        documents.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, size in [*((documents[i], len(ids)) for i, ids in wanted.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end and length > 0
            end += length
        assert end == size if size else end <= 2048
    sizes = [sum(length for _, length in s) for s in sequences.values()]
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sizes)
    assert padding <= 0.01 * sum(sizes)


def test_packing_limits(table):
    rows = [(i, "one two three " * (i % 40), i % 50) for i in range(300)]
    got = packing.pack(table(rows, DOCS + ", loss_tokens long"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, 256, 5, 60).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r)
    assert all(sum(r.length for r in s) <= 256 and len(s) <= 5 and sum(r.loss_tokens for r in s) <= 60 for s in sequences.values())
    assert sum(r.length for r in got) == sum(3 * (i % 40) + 1 for i in range(300))
    assert packing.packed(table([], DOCS)).count() == 0


def test_token_store(spark, table):
    rows = [(i * 31 % 997 - 20, t) for i, t in enumerate(texts(random.Random(2), 150))]
    path, name = run_dir(spark, "token_store_test"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(table(rows, DOCS), path, name, 2)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read_tokens(spark, path).collect()}
    start = 0
    for i, text in sorted(rows):
        ids = ids_of("byte_bpe_50k.json", text, 2)
        assert got[i] == (start, packed_ids(ids))
        start += len(ids)
    empty = run_dir(spark, "token_store_test")
    token_store.write_tokens(table([], DOCS), empty, name, 2)
    assert token_store.read_tokens(spark, empty).count() == 0


def test_damaged_block():
    ids = np.random.default_rng(1).zipf(1.3, 200_000) % 1000
    frequencies = token_store.share_out(np.bincount(ids, minlength=1000))
    states, places, checks, words = token_store.encode_block(ids, frequencies)
    symbols = np.repeat(np.arange(1000, dtype=np.uint32), frequencies)
    assert (token_store.decode_block(len(ids), states, places, checks, words, frequencies, symbols) == ids).all()
    damaged = words[:1000] + bytes([words[1000] ^ 1]) + words[1001:]
    with pytest.raises(ValueError, match="checksum"):
        token_store.decode_block(len(ids), states, places, checks, damaged, frequencies, symbols)


def test_near_duplicate_vectors(table, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 60)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 32))
    near = base[draw.integers(20, size=250)] + draw.normal(size=(250, 32)) * 0.22
    vectors = [*base.tolist(), *near.tolist(), *[near[0].tolist()] * 5, (near[1] * 3).tolist(), base[0].tolist() + [0.0]]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    rows = [(i * 7 % 1009, v) for i, v in enumerate(vectors + odd)]
    ids = np.array([i for i, _ in rows[:len(vectors)]])
    unit = np.array([v[:32] for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = ids.copy()
    for _ in ids:
        root = np.where(linked, root, 10**9).min(axis=1)
    wanted = {int(i): (int(n) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
    wanted |= {i: (0, i, True) for i, _ in rows[len(vectors):]}
    got = embedding_dedup.near_duplicates(table(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == wanted
    assert embedding_dedup.near_duplicates(table([], "vec_id long, embedding array<float>")).count() == 0


def test_equal_vectors_with_signed_zeros_are_joined_by_a_number_first(spark, table):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [-0.0, 1.0]), (4, [1.0, 0.0]), (4, [1.0, -0.0]), (None, [0.0, 1.0]), (5, [-0.0])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = embedding_dedup.near_duplicates(table(rows, "vec_id long, embedding array<float>"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(0, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 1, 4), (4, 1, 4), (5, 0, 5)]
    orders = re.findall(r"Sort \[(\w+)", plan)
    assert "mark" in orders and not {"embedding", "transform", "knownfloatingpointnormalized"} & set(orders)


def test_vectors_of_unequal_length_as_rows():
    vectors = pa.array([[9.0], [3.0, 4.0], [2.0], [0.0, -5.0, 0.0]], pa.list_(pa.float32())).slice(1)
    assert np.allclose(embedding_dedup._unit(vectors, 3), [[0.6, 0.8, 0], [1, 0, 0], [0, -1, 0]])


def sentences(draw, insult):
    """Made-up prose; ``nitwurzel`` is an invented insult."""
    words = [draw.choice(["river", "stone", "walks", "green", "under", "night", "wurst", "nitrogen"]) for _ in range(draw.randint(3, 200))]
    if insult:
        words.insert(draw.randrange(len(words)), insult)
    return " ".join(words) + "."


def test_toxicity(table):
    draw = random.Random(6)
    labelled = [(i, sentences(draw, "nitwurzel" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    docs, labels = table([r[:2] for r in labelled], DOCS), table([(i, t) for i, _, t in labelled], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    unseen = [(9000 + i, sentences(draw, x)) for i, x in enumerate(["nitwurzel", "NITWURZEL!", "n.i.t.w.u.r.z.e.l", "nitxwurzel", "nitwurzels"] * 4)]
    clean = [(i, sentences(draw, "")) for i in range(100)] + [(100, None), (101, "")]
    kept = toxicity.drop_toxic(table(unseen + clean, DOCS), model)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in clean]


def test_quality(table):
    draw = random.Random(8)
    def text(good):
        return sentences(draw, "") if good else "\n".join([sentences(draw, ""), "BUY!! " * draw.randint(30, 300)])
    labelled = [(i, text(i % 2), i % 2) for i in range(400)]
    model = quality.fit_quality(table([r[:2] for r in labelled], DOCS), table([(i, q) for i, _, q in labelled], "doc_id long, quality int"))
    scores = model.score([text(i % 2).encode() for i in range(100)])
    assert ((scores >= 0.3) == np.arange(100) % 2).all()
    assert 0 <= model.score([b""])[0] <= 1


def test_scores_without_labels(table):
    docs, labels = table([(1, "text"), (2, None)], DOCS), table([], "doc_id long, toxic int, quality int")
    for model in (toxicity.fit_toxicity(docs, labels), quality.fit_quality(docs, labels)):
        assert [round(r.score, 3) for r in learning.with_scores(docs, model.score).collect()] == [0.5, 0.5]
