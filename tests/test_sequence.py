"""The global event sequence: numbers 0..n-1 that follow the requested order, with no gaps."""

import random

from libvault.operators.common import with_sequence


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def _check(spark, rows, schema, order):
    cols = [part.split()[0] for part in schema.split(",")]
    df = spark.createDataFrame(rows, schema).repartition(7)
    got = with_sequence(df, order).collect()
    assert sorted(r.seq for r in got) == list(range(len(rows)))
    by_seq = [tuple(r[c] for c in order) for r in sorted(got, key=lambda r: r.seq)]
    expected = sorted((tuple(r[cols.index(c)] for c in order) for r in rows), key=_sort_key)
    assert by_seq == expected
    kept = sorted((tuple(r[c] for c in cols) for r in got), key=_sort_key)
    assert kept == sorted(rows, key=_sort_key)


def test_numbers_follow_the_order_with_nulls_and_repeated_keys(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 2, 3, 50, -4]), rnd.choice([None, "a", "b", "zz", ""]), i)
            for i in range(3000)]
    _check(spark, rows, "day int, name string, id int", ["day", "name", "id"])


def test_a_key_holding_a_third_of_the_rows_is_numbered_without_gaps(spark):
    rows = [(0 if i % 3 == 0 else i, i) for i in range(2400)]
    _check(spark, rows, "k int, id int", ["k", "id"])


def test_ties_in_the_order_still_get_distinct_numbers(spark):
    rows = [(i % 4, f"same-{i % 4}") for i in range(400)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    got = with_sequence(df, ["k"]).collect()
    assert sorted(r.seq for r in got) == list(range(400))
    assert [r.k for r in sorted(got, key=lambda r: r.seq)] == sorted(r[0] for r in rows)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k int, id int")
    assert with_sequence(df, ["k", "id"]).count() == 0
