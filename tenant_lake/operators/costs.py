"""Aggregate daily costs, and parse and serialize the cost service's positional JSON format."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_format,
    get,
    lit,
    map_keys,
    map_values,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_date,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tenant_lake.functions import dates, money
from tenant_lake.functions import variants as V
from tenant_lake.functions.expressions import (
    let,
    explode_with_index,
    with_columns_no_pushdown,
)
from tenant_lake.operators.joins import join_on

SUBSCRIPTION_KEY = ["client", "subscription_id"]
FILE_KEY = [*SUBSCRIPTION_KEY, "file_kind", "run_date"]
LABEL_COLUMNS = ["resource_group", "resource_type", "meter_category"]
SPEND_KEY = [*SUBSCRIPTION_KEY, "usage_date", *LABEL_COLUMNS]
COST_COLUMNS = ["total_cost", "usage_date", *LABEL_COLUMNS]

HISTORY_DAYS = 365
ROWS_PER_ENVELOPE = 20_000

# The columns of a cost response, in the order of a row's values.
RESPONSE_COLUMNS = [
    {"name": "totalCost", "type": "Number"},
    {"name": "UsageDate", "type": "Number"},
    {"name": "ResourceGroupName", "type": "String"},
    {"name": "ResourceType", "type": "String"},
    {"name": "MeterCategory", "type": "String"},
]

_AMOUNT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?0*[0-9]{1,4})?\z"
_ROUNDED_NUMBER_PATTERN = r"[0-9]([eE][+-]?[0-9]+\s*[,\]}]|[0-9.]{37})"
# Group 1 captures strings and other text up to the next number; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def daily_totals(
    usage: DataFrame, owner_cols: Sequence[str] = tuple(SUBSCRIPTION_KEY)
) -> DataFrame:
    """Sum charges by ``owner_cols``, UTC date and the three label columns."""
    return (
        usage.withColumn("usage_date", to_date("usage_ts"))
        .groupBy(*owner_cols, "usage_date", *LABEL_COLUMNS)
        .agg(
            money.total("cost_amount").alias("total_cost"),
            count("*").alias("record_count"),
        )
    )


def read_files(files: DataFrame) -> DataFrame:
    """Parse cost files into one row per element, with named, typed columns and a ``status``.

    The status is ``ok`` or ``bad_row``. An unparseable file yields a single ``bad_file`` row, and a
    file with no elements a single ``empty_file`` row. Bad files and rows keep their ``raw_text``.

    A service response lists arrays under ``properties.rows``. A ``silver`` file (previously saved
    history) is an array of objects keyed by position. Responses may be paginated, in which case
    ``first_row`` holds each page's row offset.
    """
    if "first_row" not in files.columns:
        files = files.withColumn("first_row", lit(0))
    body = col("body")
    element = col("row.element")
    values = col("values")
    # Variants store numbers with an exponent or more than 38 digits as doubles. Files containing
    # one are parsed a second time with their numbers quoted, to preserve precision.
    quoted_body = when(
        body.rlike(_ROUNDED_NUMBER_PATTERN),
        regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )
    element_pairs = arrays_zip("element", coalesce("quoted", array()).alias("quoted"))
    rows = with_columns_no_pushdown(
        files, element=_parse_elements(body), quoted=_parse_elements(quoted_body)
    ).select(
        *FILE_KEY,
        "first_row",
        col("element").isNull().alias("is_unreadable"),
        when(col("element").isNull(), body).alias("bad_body"),
        element_pairs.alias("rows"),
    )
    rows = with_columns_no_pushdown(
        explode_with_index(rows, "rows", "row_index", "row", outer=True),
        values=_element_values(element),
    )
    typed_cols = {
        "total_cost": _parse_amount(
            coalesce(get(_element_values(col("row.quoted")), 0), get(values, 0))
        ),
        "usage_date": dates.parse_date(
            V.cast(get(values, 1), "string"), dates.COST_DATE_PATTERN
        ),
        **{
            name: V.string(get(values, COST_COLUMNS.index(name)))
            for name in LABEL_COLUMNS
        },
    }
    is_valid = (
        (array_size(values) == len(COST_COLUMNS))
        & col("total_cost").isNotNull()
        & col("usage_date").isNotNull()
    )
    status = (
        when(is_valid, "ok")
        .when(col("is_unreadable"), "bad_file")
        .when(col("row_index").isNull(), "empty_file")
        .otherwise("bad_row")
    )
    return with_columns_no_pushdown(rows, **typed_cols).select(
        *FILE_KEY,
        (col("first_row") + col("row_index")).cast("int").alias("row_index"),
        status.alias("status"),
        *(when(is_valid, col(name)).alias(name) for name in COST_COLUMNS),
        when(status != "ok", coalesce("bad_body", to_json(element))).alias("raw_text"),
    )


def valid_rows(rows: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`read_files`."""
    return rows.filter(col("status") == "ok").select(*FILE_KEY, *COST_COLUMNS)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the bad files and rows from :func:`read_files` in the quarantine schema."""
    return rows.filter(col("status").isin("bad_file", "bad_row")).select(
        *FILE_KEY, "row_index", col("status").alias("reason"), "raw_text"
    )


def readable_files(rows: DataFrame) -> DataFrame:
    """Return the files that :func:`read_files` could parse, including those with no valid rows."""
    return rows.filter(col("status") != "bad_file").select(*FILE_KEY).distinct()


def to_envelopes(totals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Serialize daily totals into a response ``body`` per subscription, even if it has no rows.

    Subscriptions with more than ``ROWS_PER_ENVELOPE`` rows are paginated by ``page_no`` to limit
    the size of any single value. ``totals`` is read twice.
    """
    labels_json = to_json(array(*LABEL_COLUMNS))
    row_json = concat_ws(
        ",",
        concat(lit("["), to_json(col("total_cost").cast("variant"))),
        date_format("usage_date", "yyyyMMdd"),
        substr(labels_json, lit(2)),
    )
    page_counts = totals.groupBy(*SUBSCRIPTION_KEY).agg(
        ceil(count("*") / ROWS_PER_ENVELOPE).alias("pages")
    )
    sorted_rows = sort_array(collect_list(struct("usage_date", row_json.alias("text"))))
    pages = (
        join_on(totals, page_counts, SUBSCRIPTION_KEY)
        .groupBy(
            *SUBSCRIPTION_KEY,
            pmod(xxhash64("usage_date", *LABEL_COLUMNS), "pages").alias("page"),
        )
        .agg(array_join(sorted_rows["text"], ",").alias("rows"))
    )
    columns_json = json.dumps(RESPONSE_COLUMNS, separators=(",", ":"))
    prefix = '{"properties":{"columns":' + columns_json + ',"rows":['
    body = concat_ws("", lit(prefix), "rows", lit("]}}"))
    page_cols = zeroifnull("page").alias("page_no"), body.alias("body")
    return subscriptions.join(pages, SUBSCRIPTION_KEY, "left").select(
        *SUBSCRIPTION_KEY, *page_cols
    )


def _is_silver() -> Column:
    return col("file_kind") == "silver"


def _parse_elements(body: Column) -> Column:
    response = V.parse_object(body, "properties: struct<rows: array<variant>>")
    return when(_is_silver(), V.parse_elements(body)).otherwise(
        response["properties"]["rows"]
    )


def _element_values(element: Column) -> Column:
    expected_keys = lit([str(position) for position in range(len(COST_COLUMNS))])
    silver_values = let(
        V.fields(element),
        lambda fields: when(map_keys(fields) == expected_keys, map_values(fields)),
    )
    return when(_is_silver(), silver_values).otherwise(V.elements(element))


def _parse_amount(value: Column) -> Column:
    """Parse a quoted or unquoted number to 12 decimal places, rounding half away from zero."""
    return let(
        V.cast(value, "string"),
        lambda text: when(text.rlike(_AMOUNT_PATTERN), text.try_cast(money.MONEY_TYPE)),
    )
