"""The prefix trie over conversations made up for the test."""

from hashlib import sha256

from roadgauge.llm.conversation_trie import gather_turns, prefix_trie, trie_report

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def test_copies_inner_ends_and_turnless_conversations(spark):
    a, b, c = ("user", "one two"), ("bot", "three"), ("user", "four five six")
    told = [(9, [a, b]), (2, [a, b, c]), (3, [a, b]), (4, []), (5, [a, c]), (6, [b]), (7, [a, b, c])]
    rows = {(r.depth, r.conv_id): r for r in trie_report(spark.createDataFrame(told, SCHEMA)).collect()}
    assert {k: (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.text) for k, r in rows.items()} == {
        (0, 2): (None, 7, 2, 3, 14, None), (1, 2): (2, 5, 2, 2, 14, "one two"), (2, 2): (2, 4, 1, 1, 6, "three"),
        (3, 2): (2, 2, 0, 1, 3, "four five six"), (2, 5): (2, 1, 0, 1, 0, "four five six"), (1, 6): (2, 1, 0, 1, 0, "three")}
    assert rows[2, 2].ends_sha256 == sha256(b"3,9").hexdigest() and rows[0, 2].ends_sha256 == sha256(b"4").hexdigest()
    assert rows[1, 2].ends_sha256 == sha256(b"").hexdigest()


def test_many_copies_are_listed_in_blocks(spark):
    turns = [("user", "hello")]
    ids = [*range(5), *range(200_000, 200_005)]
    nodes, ends = prefix_trie(spark.createDataFrame([(i, turns) for i in ids], SCHEMA))
    assert nodes.count() == 2 and sorted(list(r.conv_ids) for r in ends.collect()) == [ids[:5], ids[5:]]
    report = {r.depth: r.ends_sha256 for r in trie_report(spark.createDataFrame([(i, turns) for i in ids], SCHEMA)).collect()}
    assert report[1] == sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_turn_order_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 2, "u", "b", 0), (1, None, None, "first", 0), (1, 2, "u", "a", 0), (None, 1, "u", "lost", 0)],
                                 "conv_id long, turn long, role string, text string, depth int")
    assert [tuple(map(tuple, r.turns)) for r in gather_turns(rows).collect()] == [(("", "first"), ("u", "a"), ("u", "b"))]
    assert trie_report(gather_turns(rows.limit(0))).count() == 0
