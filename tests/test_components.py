from libvault.operators.components import connected_components


def labels(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    e = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r.id: r.label for r in connected_components(v, e).collect()}


def test_long_chain_is_one_group(spark):
    got = labels(spark, range(1000), [(i, i + 1) for i in range(999)])
    assert got == dict.fromkeys(range(1000), 0)


def test_loops_repeats_and_single_vertices(spark):
    got = labels(spark, [1, 2, 3, 4, 5, 9], [(2, 1), (1, 2), (3, 3), (5, 4), (9, 5)])
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 9: 4}


def test_no_edges(spark):
    assert labels(spark, [7, 8], []) == {7: 7, 8: 8}
