"""Each operator against a plain model of its result, on small rows that the tests make up."""
import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import exact_dedup, line_dedup, mixing, simhash

DOCS = "doc_id long, text string, source string"
#: Made-up texts: null, blank, one word, white space of all kinds, other alphabets, a long one without blanks.
ODD = [None, "", "  \n\t", "word", "Word", "a\x0bb\x0cc\rd", " no break", "Straße Ünder ÉTÉ", "日本語 テキスト", "x" * 200_000, "\n\n\n"]


def words(draw, count):
    return " ".join(draw.choice(["red", "Blue", "green", "one", "two", "three", "four", "über"]) for _ in range(count))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    shared = [words(draw, 8) for _ in range(6)]
    texts = [*ODD, *ODD[:4]]
    for _ in range(120):
        lines = [words(draw, draw.randint(0, 12)) for _ in range(draw.randint(1, 6))]
        lines[draw.randrange(len(lines))] = draw.choice(shared).upper() + " " * draw.randint(0, 2)
        texts.append("\n".join(lines))
    base = words(draw, 120)
    texts += [base, base + " end", base.replace("red", "red ", 1), base.lower(), base + "\n"]
    return [(i * 7 % 1009, t, draw.choice(["b", "a", "a", "a", None, ""])) for i, t in enumerate(texts)]


def as_dict(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_dedup_lines(table, corpus):
    def key(line):
        return "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text, _ in corpus:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    got = as_dict(line_dedup.dedup_lines(table(corpus, DOCS).withColumn("n_lines", F.lit("old")).withColumn("line", F.lit(1))))
    assert len(got) == len(corpus)
    for i, text, source in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        assert got[i] == {"doc_id": i, "text": "\n".join(kept), "source": source, "line": 1, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}


def test_dedup_lines_without_ids_or_rows(table):
    line = "a line that is long enough to count"
    got = line_dedup.dedup_lines(table([(None, line, ""), (None, line, ""), (1, line, ""), (1, line, ""), (2, line, "")], DOCS)).collect()
    assert [r.n_dropped for r in got] == [0] * 5
    assert line_dedup.dedup_lines(table([], DOCS)).count() == 0


def fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def test_simhash_groups(table, corpus):
    prints = {i: fingerprint(t) for i, t, _ in corpus}
    groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = as_dict(simhash.near_duplicates(table(corpus, DOCS)))
    assert got == {i: {"doc_id": i, "fingerprint": f"{p:016x}", "component_id": groups[i]} for i, p in prints.items()}
    kept = simhash.one_of_each(table(corpus, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == ["doc_id", "text", "source"]


def test_fingerprints_link_in_dense_neighbourhoods(spark):
    """Made-up fingerprints with few set bits, so that many pairs are just inside or outside the limit."""
    draw = random.Random(3)
    prints = {n: sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) for n in range(400)}
    prints = {n: p for p, n in {p % 2**64: n for n, p in prints.items()}.items()}
    rows = [(n, p - 2**64 if p >= 2**63 else p) for n, p in prints.items()]
    links = simhash.close_links(spark.createDataFrame(rows, "node long, bits long")).collect()
    pairs = {(r.one, r.two) for r in links}
    assert all((prints[a] ^ prints[b]).bit_count() < 64 for a, b in pairs)
    wanted = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert components(prints, lambda a, b: (a, b) in pairs or (b, a) in pairs) == wanted


def test_simhash_without_ids_or_rows(table):
    text = "some words that two rows without an id share"
    got = simhash.near_duplicates(table([(None, text, ""), (None, text, ""), (None, "quite another text here", ""), (4, text, "")], DOCS))
    assert sorted((r.doc_id is None, r.component_id or 0) for r in got.collect()) == [(False, 4), (True, 0), (True, 4), (True, 4)]
    assert simhash.near_duplicates(table([], DOCS)).count() == 0


def test_equal_texts(table, corpus):
    groups = {}
    for i, text, _ in corpus:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    wanted = {}
    for plain, rows in groups.items():
        for _, i in rows:
            keep = min(rows)[1]
            wanted[i] = {"doc_id": i, "keep_id": keep, "group_size": len(rows), "kept": i == keep, "text_sha256": hashlib.sha256(plain.encode()).hexdigest()}
    assert as_dict(exact_dedup.equal_texts(table(corpus, DOCS))) == wanted
    assert exact_dedup.equal_texts(table([], DOCS)).count() == 0


def test_equal_texts_with_short_digests(table):
    """One-byte digests clash, so longer ones are taken."""
    rows = [(i, f"text {i // 2}", "") for i in range(800)]
    got = exact_dedup.equal_texts(table(rows, DOCS), digests=(1, 16))
    assert {r.group_size for r in got.collect()} == {2}


def targets(sizes):
    """Shares out 150 % by weight, step by step."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    found, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        for s in over or open_:
            found[s] = 2.0 * sizes[s] if over else left * weight[s] / total
        left -= sum(found[s] for s in over)
        open_ -= over or open_
    return found


def test_mix_sources(table, corpus):
    docs = table(corpus, DOCS).withColumn("size", mixing.word_count(F.col("text")))
    got = as_dict(mixing.mix_sources(docs))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in corpus}
    sizes = {s: sum(size[i] for i, _, own in corpus if own == s) for s in {s for _, _, s in corpus}}
    wanted = targets(sizes)
    for i, _, source in corpus:
        row = got[i]
        assert (row["size"], row["source_size"]) == (size[i], sizes[source])
        assert row["target"] == pytest.approx(wanted[source])
        assert row["taken"] == row["copies"] * size[i] <= 2 * size[i]
    for source, target in wanted.items():
        taken = sum(got[i]["taken"] for i, _, own in corpus if own == source)
        assert abs(taken - target) <= 2 * max(size[i] for i, _, own in corpus if own == source)
    assert as_dict(mixing.mix_sources(docs.repartition(5))) == got
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    emitted = mixing.mixed_documents(table(corpus, DOCS)).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in emitted} == {i: r["copies"] for i, r in got.items() if r["copies"]}


def test_columns_with_the_names_of_inner_ones_stay(table):
    """Made-up rows with repeated and missing ids, and columns named like those that the operators use inside."""
    rows = [(1, "a b c d", "x"), (1, "other words stand here", "x"), (2, "a b c d", None), (None, "a b c d", "y"), (None, None, "y")]
    names = ["kept", "_kept", "rest", "row", "_source", "_band", "_slice", "_offset", "_ahead", "bits", "Copies2"]
    docs = table(rows, DOCS).withColumns({name: F.concat(F.lit(name), F.coalesce("text", F.lit(""))) for name in names})
    one = simhash.one_of_each(docs)
    assert one.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in one.collect()) == [(0, ""), (0, "a b c d"), (1, "a b c d"), (1, "other words stand here")]
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text"))))
    assert set(docs.columns) < set(mixed.columns)
    emitted = mixing.mixed_documents(docs)
    assert emitted.columns == docs.columns
    for r in [*one.collect(), *mixed.collect(), *emitted.collect()]:
        assert all(r[name] == name + (r.text or "") for name in names)
    assert mixed.count() == len(rows)
