"""Normalize workspace scans and workspace lists into flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    inline_outer,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    parse_json,
    struct,
    to_json,
    transform,
    when,
)

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.operators import trees
from tenant_lake.operators.snapshots import SNAPSHOT_KEY

GRANT_KEY = ["user_id", "object_id", "access_right", "object_type"]
CONTENT_KEY = ["workspace_id", "object_id", "object_type"]
LOAD_METADATA_COLUMNS = ["client", "dwh_date"]


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the load date, so rows retain it when they move from their date partition to gold."""
    return df.withColumn("dwh_date", col("run_date"))


def flatten(
    scans: DataFrame, *, artifacts: bool = True, entries: bool = True, **columns: Column
) -> DataFrame:
    """Flatten scans to one row per node, with the columns the tables below need and no raw JSON.

    Disable ``artifacts`` or user ``entries`` to skip computing them when a table does not use them.
    Extra ``columns`` are evaluated on each row of :func:`trees.flatten_scans` and also returned.
    """
    if artifacts:
        columns["source_id"] = trees.text_field("id")
        columns["attributes"] = when(~trees.is_workspace(), trees.attribute_set())
    if entries:
        columns["profiles"] = transform(member_fields(), _profile_struct)
        columns["rejected"] = trees.rejected_items()
        columns["entries"] = transform(
            "entries", lambda entry: entry.dropFields("fields", "reason")
        )
    nodes = trees.flatten_scans(scans, artifacts=artifacts, entries=entries)
    return nodes.select(
        *trees.POSITION_COLUMNS,
        *CONTENT_KEY,
        *(c.alias(name) for name, c in columns.items()),
    )


def member_fields() -> Column:
    """Return one map of all fields per member of a valid workspace; null for other nodes."""
    members = F.filter("entries", lambda entry: entry["user_id"].isNotNull())
    return when(trees.is_workspace() & col("reason").isNull(), members["fields"])


def user_access(nodes: DataFrame) -> DataFrame:
    """Return the distinct grants per snapshot. Artifacts do not inherit workspace permissions."""
    return trees.user_entries(nodes).select(*SNAPSHOT_KEY, *GRANT_KEY).distinct()


def workspace_content(nodes: DataFrame) -> DataFrame:
    """Build the workspace-to-artifact bridge table, keeping duplicates."""
    return trees.artifacts(nodes).select(*SNAPSHOT_KEY, *CONTENT_KEY)


def user_profiles(nodes: DataFrame) -> DataFrame:
    """Return distinct member profiles per snapshot. Missing fields are ``''``; nulls stay null."""
    profiles = nodes.select(*SNAPSHOT_KEY, inline_outer("profiles"))
    return profiles.filter(col("graph_id").isNotNull()).distinct()


def rejected_scan_items(nodes: DataFrame) -> DataFrame:
    """Return rejected documents, collection elements and user entries with position and raw text.

    Items nested inside a rejected item are not listed separately.
    """
    positioned_nodes = nodes.withColumn("pos", col("pos").cast("bigint"))
    items = positioned_nodes.select(*trees.POSITION_COLUMNS, inline_outer("rejected"))
    return items.filter(col("reason").isNotNull())


def distinct_member_records(nodes: DataFrame) -> DataFrame:
    """Deduplicate the member records of each snapshot, keeping all their ``fields``.

    Records are duplicates when their non-null fields match in name, JSON type and value. A key that
    is null in any of the duplicates is kept as a null field, so that it still becomes a column.
    """
    non_null_fields = map_filter("fields", lambda _, value: ~is_variant_null(value))
    null_keys = map_keys(map_filter("fields", lambda _, value: is_variant_null(value)))
    records = (
        trees.members(nodes)
        .select(
            *SNAPSHOT_KEY,
            to_json(non_null_fields).alias("filled"),
            null_keys.alias("null_keys"),
        )
        .groupBy(*SNAPSHOT_KEY, "filled")
        .agg(array_distinct(F.flatten(collect_set("null_keys"))).alias("null_keys"))
    )
    null_values = transform("null_keys", lambda _: parse_json(lit("null")))
    fields = map_concat(
        V.fields(parse_json("filled")), map_from_arrays("null_keys", null_values)
    )
    return records.select(*SNAPSHOT_KEY, fields.alias("fields"))


def artifact_attributes(
    nodes: DataFrame, collections: Sequence[str] | None = None
) -> DataFrame:
    """Return the attribute set of each artifact, optionally filtered to ``collections``.

    ``source_id`` is the ``id`` attribute. Unlike ``object_id``, it has no fallback.
    """
    artifacts = trees.artifacts(nodes)
    if collections is not None:
        artifacts = artifacts.filter(col("collection_name").isin(list(collections)))
    return artifacts.select(
        *SNAPSHOT_KEY, "collection_name", "object_id", "source_id", "attributes"
    )


def parse_records(docs: DataFrame) -> DataFrame:
    """Parse the JSON string ``doc`` into a ``fields`` map, or null if it is not a JSON object."""
    return with_columns_no_pushdown(docs, fields=V.fields(V.parse(col("doc"))))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rows from :func:`parse_records` that are not objects, in the quarantine schema."""
    return records.filter(col("fields").isNull()).select(
        *SNAPSHOT_KEY,
        col("pos").cast("bigint"),
        lit("bad_document").alias("reason"),
        col("doc").alias("raw_text"),
    )


def workspace_records(records: DataFrame) -> DataFrame:
    """Return the parsed workspace list with load metadata, which replaces same-named source fields.

    ``workspace_id`` and ``workspace_name`` are populated only from JSON strings, regardless of the
    column types inferred for those fields.
    """
    return with_load_date(records.filter(col("fields").isNotNull())).select(
        *SNAPSHOT_KEY,
        "dwh_date",
        V.string(col("fields")["id"]).alias("workspace_id"),
        V.string(col("fields")["name"]).alias("workspace_name"),
        map_filter("fields", lambda key, _: ~key.isin(LOAD_METADATA_COLUMNS)).alias(
            "fields"
        ),
    )


def _profile_struct(fields: Column) -> Column:
    def get_or_empty(key: str) -> Column:
        return when(fields[key].isNull(), "").otherwise(V.string(fields[key]))

    return struct(
        V.cast(fields["graphId"], "string").alias("graph_id"),
        get_or_empty("emailAddress").alias("email_address"),
        get_or_empty("displayName").alias("display_name"),
    )
