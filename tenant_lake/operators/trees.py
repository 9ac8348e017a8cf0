"""Flatten nested workspace scans into workspaces, artifacts and user entries.

A scan document is a workspace *tree* if it is a JSON object with a workspace id. Each of its arrays
other than ``users`` is a *collection* of *artifacts*; artifact types are not hardcoded. Workspaces
and artifacts are both *nodes*: each has an id, a type and a ``users`` array of access rights. All
nodes are extracted in a single pass, and nothing in this module requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    inline,
    inline_outer,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    rtrim,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import let, with_columns_no_pushdown

# The access right field name varies by node type, e.g. groupUserAccessRight.
ACCESS_RIGHT_KEY_SUBSTRING = "UserAccessRight"

POSITION_COLUMNS = ["client", "run_date", "pos", "collection_name", "item_index"]


def flatten_scans(
    scans: DataFrame, *, artifacts: bool = True, entries: bool = False
) -> DataFrame:
    """Flatten ``scans`` into one row per document and one per collection element.

    ``body`` is the node's JSON value, and ``reason`` is its rejection reason, if any.
    ``collection_name`` is null for the document itself. If ``entries`` is true, an ``entries``
    column holds the parsed elements of the node's ``users`` array. If ``artifacts`` is false,
    collections are skipped.

    Variants do not preserve key order. Order matters only when a user entry has multiple access
    rights or two collections share a type, so only those documents are also parsed as text, with
    each node's JSON text in ``source``. For a rejected document, ``source`` is the raw input.
    """
    body, doc = col("body"), col("doc")
    docs = with_columns_no_pushdown(
        scans.select("client", "run_date", "pos", "doc"), body=V.parse(doc)
    )
    docs = docs.withColumn("workspace_id", V.identifier(body, "id"))
    has_workspace_id = col("workspace_id").isNotNull()
    docs = docs.withColumn(
        "collections",
        when(has_workspace_id & lit(artifacts), _extract_collections(body)),
    )
    ordered_fields = map_entries(from_json(doc, "map<string,string>", V.READER_OPTIONS))
    docs = docs.withColumn("in_order", when(_order_matters(entries), ordered_fields))

    source = when(~has_workspace_id | col("in_order").isNotNull(), doc)
    null_col = lit(None)
    root_node = _node_struct(
        null_col, null_col, null_col, col("workspace_id"), body, source
    )
    artifact_nodes = flatten(transform("collections", _collection_nodes))
    nodes = docs.select(
        "client",
        "run_date",
        "pos",
        "workspace_id",
        inline(concat(array(root_node), coalesce(artifact_nodes, array()))),
    )
    type_name = coalesce(object_type(col("collection_name")), lit("workspace"))
    nodes = nodes.withColumns(
        {"object_type": type_name, "reason": _node_rejection_reason()}
    )
    return nodes.withColumn("entries", _entries()) if entries else nodes


def valid_nodes(nodes: DataFrame) -> DataFrame:
    """Filter the output of :func:`flatten_scans` to valid workspaces and artifacts."""
    return nodes.filter(col("object_id").isNotNull())


def is_workspace() -> Column:
    """Match workspace nodes. The type is ambiguous, as a collection may be named ``workspaces``."""
    return col("collection_name").isNull()


def workspaces(nodes: DataFrame) -> DataFrame:
    return valid_nodes(nodes).filter(is_workspace())


def artifacts(nodes: DataFrame) -> DataFrame:
    return valid_nodes(nodes).filter(~is_workspace())


def user_entries(nodes: DataFrame) -> DataFrame:
    """Return one row per valid user entry of a workspace or artifact, including duplicates."""
    node_cols = [
        "client",
        "run_date",
        "workspace_id",
        "collection_name",
        "object_type",
        "object_id",
    ]
    rows = valid_nodes(nodes).select(*node_cols, inline_outer("entries"))
    return rows.filter(col("user_id").isNotNull())


def members(nodes: DataFrame) -> DataFrame:
    """Return the workspace-level user entries."""
    return user_entries(workspaces(nodes))


def slim_entries() -> Column:
    """Project valid entries to user id, access right and principal type to reduce shuffle size."""
    return transform(
        F.filter("entries", lambda entry: entry["user_id"].isNotNull()),
        lambda entry: struct(
            entry["user_id"].alias("user_id"),
            entry["access_right"].alias("access_right"),
            V.string(entry["fields"]["principalType"]).alias("principal_type"),
        ),
    )


def text_field(key: str) -> Column:
    """Return a node's top-level field if it is a JSON string, otherwise null."""
    return V.string(col("body"), key)


def attribute_set() -> Column:
    """Return a node's string fields as sorted (key, value) pairs, since maps are not comparable."""
    return sort_array(map_entries(V.string_fields(col("body"))))


def object_type(collection_name: Column) -> Column:
    """Singularize a collection name by stripping all trailing ``s`` characters."""
    return rtrim(collection_name, lit("s"))


def rejected_items() -> Column:
    """Return the node if rejected, otherwise its rejected user entries, with reason and raw text."""

    def build_reject(user_index: Column, reason: Column, raw_text: Column) -> Column:
        return struct(
            user_index.alias("user_index"),
            reason.alias("reason"),
            raw_text.alias("raw_text"),
        )

    def build_entry_rejects(raw_entries: Column) -> Column:
        return transform(
            "entries",
            lambda entry, index: when(
                entry["reason"].isNotNull(),
                build_reject(index, entry["reason"], to_json(raw_entries[index])),
            ),
        )

    raw_text = when(is_workspace(), col("source")).otherwise(to_json("body"))
    return when(
        col("reason").isNotNull(),
        array(build_reject(lit(None).cast("int"), col("reason"), raw_text)),
    ).when(
        exists("entries", lambda entry: entry["reason"].isNotNull()),
        array_compact(let(V.elements(col("body"), "users"), build_entry_rejects)),
    )


def _extract_collections(workspace: Column) -> Column:
    array_fields = map_entries(V.cast(workspace, "map<string,array<variant>>"))
    return F.filter(
        array_fields,
        lambda field: (field["key"] != "users") & (array_size(field["value"]) > 0),
    )


def _access_right_keys(keys: Column) -> Column:
    return F.filter(keys, lambda key: key.contains(ACCESS_RIGHT_KEY_SUBSTRING))


def _has_multiple_right_keys(node: Column) -> Column:
    key_sets = V.cast(node, "array<map<string,struct<>>>", "users")
    return exists(
        key_sets, lambda entry: array_size(_access_right_keys(map_keys(entry))) > 1
    )


def _order_matters(entries: bool) -> Column:
    types = transform("collections", lambda collection: object_type(collection["key"]))
    needs_key_order = array_size(array_distinct(types)) < array_size("collections")
    if entries:
        needs_key_order |= _has_multiple_right_keys(col("body"))
        needs_key_order |= exists(
            flatten("collections.value"), _has_multiple_right_keys
        )
    return needs_key_order


def _node_struct(
    collection_name: Column,
    collection_index: Column,
    item_index: Column,
    object_id: Column,
    body: Column,
    source: Column,
) -> Column:
    return struct(
        collection_name.cast("string").alias("collection_name"),
        collection_index.cast("int").alias("collection_index"),
        item_index.cast("int").alias("item_index"),
        object_id.alias("object_id"),
        body.alias("body"),
        source.alias("source"),
    )


def _collection_nodes(collection: Column) -> Column:
    name = collection["key"]
    position = array_position(col("in_order.key"), name)
    # Use the last value of a duplicate key, to match variant parsing.
    raw_field = try_element_at(
        F.filter("in_order", lambda field: field["key"] == name), lit(-1)
    )

    def get_object_id(item: Column) -> Column:
        return coalesce(V.identifier(item, "id"), V.identifier(item, "objectId"))

    return let(
        V.split_json_array(raw_field["value"]),
        lambda raw_items: transform(
            collection["value"],
            lambda item, index: _node_struct(
                name, position, index, get_object_id(item), item, get(raw_items, index)
            ),
        ),
    )


def _node_rejection_reason() -> Column:
    is_object = V.is_object(col("body"))
    document_reason = when(is_object, "no_workspace_id").otherwise("bad_document")
    artifact_reason = when(is_object, "no_object_id").otherwise("not_an_object")
    reason = when(is_workspace(), document_reason).otherwise(artifact_reason)
    return when(col("object_id").isNull(), reason)


def _entries() -> Column:
    return let(
        V.split_json_array(col("source"), "users"),
        lambda raw_entries: transform(
            V.cast(col("body"), "array<map<string,variant>>", "users"),
            lambda fields, index: _parse_user_entry(fields, get(raw_entries, index)),
        ),
    )


def _parse_user_entry(fields: Column, raw_json: Column) -> Column:
    """Parse a user entry into a struct. Rejected entries have a ``reason`` and no ``user_id``."""
    keys = coalesce(json_object_keys(raw_json), map_keys(fields))
    id_and_access_key = struct(
        V.identifier(fields["graphId"]).alias("id"),
        get(_access_right_keys(keys), 0).alias("key"),
    )
    return let(
        id_and_access_key,
        lambda entry: struct(
            when(entry["key"].isNotNull(), entry["id"]).alias("user_id"),
            V.string(try_element_at(fields, entry["key"])).alias("access_right"),
            fields.alias("fields"),
            when(fields.isNull(), "not_an_object")
            .when(entry["id"].isNull(), "no_graph_id")
            .when(entry["key"].isNull(), "no_access_right")
            .alias("reason"),
        ),
    )
