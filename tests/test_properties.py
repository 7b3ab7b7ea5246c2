"""Properties that hold for any input: generated poll lists and documents, and the test tables."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from libvault.functions.docs import is_valid_json
from libvault.functions.status import count_other, count_status
from libvault.operators import backup, restore
from libvault.sources.tables import read_table
from tests.conftest import data_dir

STATUSES = st.lists(st.one_of(st.none(), st.sampled_from(
    ["INSTALLED", "installed", "Installed", "FAILED", "Failed", "PENDING", "pending",
     "INSTALLING", "RESOLVING", "SKIPPED", "UNINSTALL_ON_RESTART", "failed ", ""])), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(STATUSES, min_size=1, max_size=40))
def test_four_counts_sum_to_the_list_size(spark, lists):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "id int, statuses array<string>")
    c = F.col("statuses")
    got = df.select((count_status(c, "installed") + count_status(c, "failed")
                     + count_status(c, "pending") + count_other(c)).alias("total"),
                    F.size(c).alias("size")).collect()
    assert all(r.total == r.size for r in got)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=12)


def _python_valid(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(JSON_VALUES, st.integers(0, 6), st.integers(0, 60)), min_size=20, max_size=60))
def test_validity_agrees_with_a_json_parser(spark, cases):
    texts = []
    for value, damage, cut in cases:
        text = json.dumps(value, indent=2 if damage == 1 else None)
        if damage == 2:
            text = text[: max(0, min(cut, len(text) - 1))]
        elif damage == 3:
            text = text + " }x"
        elif damage == 4:
            text = text + " ]"
        elif damage == 5:
            text = text + ", 1"
        elif damage == 6:
            text = text + " " + text
        texts.append(text)
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = [r.v for r in df.select(is_valid_json(F.col("payload")).alias("v")).collect()]
    assert got == [_python_valid(t) for t in texts]


def test_every_restored_backup_path_is_an_export_destination(spark):
    manifests = read_table(spark, data_dir("sf0.01"), "backup_manifests")
    restored = (restore.plan_restore(manifests, keep_paths=True).filter(F.col("from_backup"))
                .select("manifest_path", F.col("restored").alias("dst")))
    exported = backup.plan_export(manifests).select("manifest_path", "dst")
    assert restored.count() > 0
    assert restored.join(exported, ["manifest_path", "dst"], "left_anti").count() == 0
