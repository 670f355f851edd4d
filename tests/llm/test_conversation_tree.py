"""The tree of conversations on small made-up conversations."""

from roadgrid.llm import conversation_tree as tree_module
from roadgrid.llm.conversation_tree import conversation_tree, end_digests, end_lists

# Made-up turns: two identical conversations, one that is the beginning of others, null and repeated turns.
TURNS = [
    (1, 1, "user", "hello"), (1, 2, "bot", "hi"), (2, 5, "user", "hello"), (2, 6, "bot", "hi"), (3, 1, "user", "hello"),
    (4, 2, "bot", "hi"), (4, None, "user", "hello"), (4, 3, "user", "é"), (6, 1, None, None), (6, 1, None, None), (None, 1, "user", "lost"),
]


def test_nodes_and_end_lists(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = conversation_tree(turns, spark.createDataFrame([(1,), (9,)], "conv_id long"))
    at = {bytes(r.node): list(r.conv_ids) for r in ends.collect()}
    found = sorted((*(-1 if x is None else x for x in r[1:]), *at.get(bytes(r.node), [])) for r in nodes.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect())
    assert found == [
        (1, 0, -1, 6, 2, 2, 19, 9), (1, 1, 1, 4, 1, 1, 19, 3), (1, 2, 1, 3, 1, 1, 4, 1, 2), (4, 3, 1, 1, 0, 1, 0, 4),
        (6, 1, 1, 1, 1, 1, 0), (6, 2, 6, 1, 0, 1, 0, 6),
    ]
    assert conversation_tree(turns.limit(0))[0].count() == 0


def test_long_end_lists_come_in_blocks(spark):
    steps = spark.range(20_000).selectExpr("id * 7 as conv_id", "cast('n' as binary) as node", "true as is_end")
    ends = end_lists(steps)
    assert max(len(r.conv_ids) for r in ends.collect()) <= tree_module.ENDS_PER_BLOCK
    whole = spark.sql("select sha2(array_join(sequence(0L, 139993L, 7L), ','), 256)").first()[0]
    assert [r.ends_sha256 for r in end_digests(ends).collect()] == [whole]
