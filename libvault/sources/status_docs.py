"""Status documents to flat library rows, and the readability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libvault.functions.docs import (
    entry_columns,
    is_valid_json,
    json_kind,
    library_statuses,
    statuses_kind,
)
from libvault.session import shuffle_joined


def flatten_statuses(docs: DataFrame, payload: str = "payload",
                     outer: bool = False, checked: bool = False) -> DataFrame:
    """One row per element of `library_statuses`, in list order.

    Only payloads that are valid JSON count. Adds `pos` (0-based), `lib_type`
    (first key of `library`), `lib_value` (a string as text, anything else as
    JSON), `is_string`, `status` and `messages`; a null or empty library gives
    null type, value and flag. Every other input column passes through. With
    ``outer`` a document with a missing or empty list keeps one row with a null
    `pos`, so fetch-level counts stay possible in the same pass. ``checked``
    says that every payload is known to be valid, which saves testing it again.
    """
    keep = [c for c in docs.columns if c != payload]
    explode = F.posexplode_outer if outer else F.posexplode
    valid = docs if checked else docs.filter(is_valid_json(F.col(payload)))
    rows = shuffle_joined(valid.select(*keep, explode(library_statuses(F.col(payload))).alias("pos", "entry")))
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"), *entry_columns(F.col("entry")))


def payload_problem(payload) -> F.Column:
    """Why a status response cannot be read, or null when it can.

    In order: `null_payload`, `invalid_json`, `not_object`, and `bad_list`
    (`library_statuses` present and not null, but not an array). A missing,
    null or empty list is readable: the cluster simply has no libraries.
    """
    kind = statuses_kind(payload)
    return (F.when(payload.isNull(), "null_payload")
            .when(~is_valid_json(payload), "invalid_json")
            .when(json_kind(payload) != "OBJECT", "not_object")
            .when(kind.isNotNull() & ~kind.isin("VOID", "ARRAY"), "bad_list"))


def quarantine_status_docs(docs: DataFrame) -> DataFrame:
    """Status responses that cannot be read, one row each with the reason."""
    return (docs.select("fetch_id", "cluster_id", "fetched_at",
                        payload_problem(F.col("payload")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def current_fetches(docs: DataFrame) -> DataFrame:
    """Each cluster's current fetch: valid JSON, greatest fetched_at, then fetch_id.

    The choice is an aggregation with map-side partial results, so a cluster
    fetched far more often than the rest does not land in one task; the chosen
    ids (one per cluster) then filter the documents through a semi join, which
    adaptive execution broadcasts while the id set is small.
    """
    latest = (docs.filter(is_valid_json(F.col("payload")))
              .groupBy("cluster_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
              .select(F.col("m.fetch_id").alias("fetch_id")))
    return docs.join(latest, "fetch_id", "left_semi")


def current_entries(docs: DataFrame, outer: bool = False) -> DataFrame:
    """Flattened library rows of every cluster's current fetch."""
    return flatten_statuses(current_fetches(docs), outer=outer, checked=True)
