"""Merkle manifests, web archives and conversation repair against plain models, on rows that the tests make up."""
import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import conversation_repair as repair
from tidepool.llm import merkle, warc


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """All levels of a tree, from the leaves up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 600])
def test_positions_follow_completion(leaves):
    levels, counts = merkle.height(leaves), {}
    nodes = [f"{n}" for n in range(leaves)]
    for spot, (level, node) in enumerate(merkle.completed(nodes, levels)):
        number = counts[level] = counts.get(level, -1) + 1
        assert merkle.position(level, number, leaves) == spot
        assert node == tree(nodes)[level][number]


def test_manifest_over_several_builders(spark):
    """One group needs two tiers of builders, one has a single leaf, and one has no name."""
    rows = spark.range(9_003).select(
        "id", F.when(F.col("id") == 5, "x").when(F.col("id") % 1000 != 1, "a").alias("lang"), F.col("id").cast("string").alias("subroot"), F.lit(1).alias("place"))
    rows = rows.withColumn("leaf", F.sha2(F.col("id").cast("string").cast("binary"), 256))
    made = merkle.manifest(rows, "lang", "id")
    assert made.columns == ["lang", "id", "leaf", "place", "subroot", "root", "proof"]
    groups = {None: [], "a": [], "x": []}
    for n in range(9_003):
        groups["x" if n == 5 else "a" if n % 1000 != 1 else None].append(sha(str(n)))
    tops = {lang: tree(nodes)[-1][0] for lang, nodes in groups.items()}
    root = tree(list(tops.values()))[-1][0]
    checked = made.withColumn("same", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert [tuple(r) for r in checked.groupBy("lang", "subroot", "root").agg(F.count("*"), F.every("same")).orderBy("lang").collect()] == [
        (lang, tops[lang], root, len(nodes), True) for lang, nodes in groups.items()]
    wrong = made.where("id < 100").select((merkle.folded(F.sha2(F.lit(b"other"), 256), F.col("proof")) == F.col("root")).alias("same"))
    assert {r.same for r in wrong.collect()} == {False}


def test_manifest_of_odd_rows(table):
    rows = table([(None, None, "b"), (1, "a", "b"), (1, "a", "b"), (1, "a", "c"), (None, "a", None), (2, "", "long" * 100_000)], "id long, lang string, text string")
    leaves = rows.withColumn("leaf", merkle.leaf_digest("id", "text"))
    made = {(r.id, r.lang, r.leaf): r for r in merkle.manifest(leaves, "lang", "id").collect()}
    assert len(made) == 5
    assert (None, "a", sha("--")) in made
    own = sorted([sha("1:1", "1:b")] * 2 + [sha("1:1", "1:c")])
    assert made[1, "a", own[0]].subroot == sha(sha("--"), *own)
    assert merkle.manifest(leaves.limit(0), "lang", "id").count() == 0


def test_archives(spark, table, tmp_path):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (9, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\nBody\r\n\r\n"),
             (6, "ü", "ß" * 300_000), (None, "u", "same"), (None, "u", "own"), (7, "u", "twice"), (7, "u", "twice"), (7, "u", "other")]
    warc.write_archives(table(pages, "page_id long, url string, html string").withColumn("payload", F.lit(3)), f"{tmp_path}/warc", archive_bytes=200_000)
    read = warc.read_archives(spark, f"{tmp_path}/warc")
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in read.collect()), key=str)
    assert found == sorted([(1, "revisit", 9, 4), (2, "revisit", 9, 4), (9, "response", None, 4), (3, "revisit", 4, 0), (4, "response", None, 0), (5, "response", None, 20),
                            (6, "response", None, 600_000), (0, "revisit", 9, 4), (0, "response", None, 3), (7, "response", None, 5), (7, "response", None, 5),
                            (7, "response", None, 5)], key=str)
    whole = sorted(((r.page_id or 0, bytes(r.payload).decode()) for r in warc.with_payloads(read).collect()))
    assert whole == sorted((n or 0, html or "") for n, _, html in pages)


def test_archives_keep_small_payloads_and_find_damage(spark, table, tmp_path):
    pages = table([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc", least=3, compression="none")
    assert [r.page_id for r in warc.read_archives(spark, f"{tmp_path}/warc").where("record_type = 'revisit'").collect()] == [3]
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    record = next(tmp_path.glob("warc/part-*")).read_bytes()
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records(record.replace(b"ab\r\n\r\n", b"xy\r\n\r\n")))


def cheapest(turns):
    """The least cost and edits for (initial, fault) pairs, by Dijkstra's algorithm."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        follows = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, follows))
        if at < len(turns):
            (role, fault), to = turns[at], at + 1
            heapq.heappush(heap, (cost + 4, audit + "D", to, state))
            if fault in (None, "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more + 3, audit + "R", to, follows))
                if role == follows or (role == "s" and not state):
                    heapq.heappush(heap, (cost + more, audit + "K", to, role))


def test_cheapest_repair():
    draw = random.Random(2)
    for size in [*range(12), *[15, 16, 17, 33, 48, 100] * 5]:
        odd = draw.choice([0.05, 0.3, 1])
        turns = [(draw.choice(["s", "u", "a", "t", ""]) if draw.random() < odd else "ua"[n % 2], draw.choice([None, "blank", "truncated"]) if draw.random() < odd else None)
                 for n in range(size)]
        conversation = repair.Conversation()
        for n, (role, fault) in enumerate(turns):
            conversation.add(n, role, fault, str(n).encode())
        assert conversation.plan()[-2:] == cheapest(turns)


def test_repaired_turns(table):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "user", "cut off"), (2, None, None, None), (3, 5, "assistant", "Hello. \n"),
            (4, 1, "user", "x" * 2_000_000 + "?"), (4, 2, "assistant", "Yes."), (None, 1, "user", "Who?"), (None, 1, "user", "Who?"), (None, 2, "bot", "I.")]
    turns = table(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("other"))
    plans = repair.repair_plans(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (1, 0, 1, 1, 2, 10, "KKDR"), 2: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 1, 0, 2, 7, "KDR")}
    fixed = repair.repaired_turns(turns, plans)
    assert [tuple(r)[1:] for r in fixed.where("conv_id = 3").orderBy("number").collect()] == [(0, "user", ""), (1, "assistant", "Hello. \n")]
    digests = {r.conv_id: r.sha256 for r in repair.fingerprints(fixed).collect()}
    assert digests[3] == sha("user:\nassistant:Hello. \n")
    assert digests[4] == sha("user:", "x" * 2_000_000, "?\nassistant:Yes.")
    assert digests[None] == sha("user:Who?\nassistant:I.") and 2 not in digests
    assert repair.repair_plans(turns.limit(0)).count() == 0
