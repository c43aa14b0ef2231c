import hashlib
import os
import random
from collections import defaultdict

from tagwave.llm import prefix_trie as pt
from tagwave.sources.tables import table_path

COLUMNS = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")


def brute(conversations):
    """Nodes as rows of COLUMNS from {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns) == depth))
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c, last in sorted(held) if last)
        rows.append((min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(nodes):
    assert nodes.columns == COLUMNS
    return sorted((tuple(r) for r in nodes.collect()), key=str)


def test_nodes_equal_brute_force(spark):
    # Made-up chats over few phrases, so that openings of all lengths repeat; one chat is very common.
    rng = random.Random(3)
    say = [("user", "hi"), ("assistant", "hello é"), ("user", ""), ("", "hi"), ("userh", "i")]
    chats = [(i, [rng.choice(say) for _ in range(rng.randrange(6))]) for i in range(300)]
    chats += [(i, [say[0], say[1], say[0]]) for i in range(1000, 1200)] + [(2000, say * 12), (-5, say * 12)]
    frame = spark.createDataFrame(chats, "conv_id long, turns array<struct<role:string,text:string>>")
    expected = brute(chats)
    for n_ranges in (1, 5, 40):
        assert found(pt.prefix_nodes(frame, n_ranges)) == expected


def test_skeleton_holds_what_neighbouring_ranges_share():
    a, b, c = (bytes([i]) * pt.CODE for i in range(3))
    assert pt.skeleton_of([(a + b, a + b + c), (a + c, b), (b + c[:7] + a, b + c)]) == [b"", a, b, a + b]


def test_ids_of_a_common_conversation_travel_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(pt, "IDS_PER_ROW", 7)
    rows = pt.walk([(i, b"") for i in range(20)], {b"": 0}, 3)
    assert [r[9] for r in rows if r[9] is not None] == [
        b"0,1,2,3,4,5,6", b"7,8,9,10,11,12,13", b"14,15,16,17,18,19"]


def test_turn_tables_with_nulls_ties_and_clashing_columns(spark):
    # Made-up turns.
    turns = [(1, 2, "user", "b", 0), (1, None, None, "a", 0), (1, 1, "user", None, 0), (2, 1, "user", None, 0),
             (2, None, "", "a", 0), (3, 1, "user", "y", 0), (3, 1, "user", "x", 0), (3, 1, "user", "x", 0)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth int")
    expected = [(1, [("", "a"), ("user", ""), ("user", "b")]), (2, [("", "a"), ("user", "")]),
                (3, [("user", "x"), ("user", "x"), ("user", "y")])]
    assert found(pt.opening_nodes(frame)) == brute(expected)
    assert found(pt.opening_nodes(frame.limit(0))) == []
    lone = spark.createDataFrame([(7, None), (None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    assert found(pt.prefix_nodes(lone)) == brute([(7, [])])


def test_real_conversations(spark):
    turns = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "conversations"))
    chats = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        chats[r.conv_id].append((r.role, r.text))
    assert found(pt.opening_nodes(turns)) == brute(list(chats.items()))
