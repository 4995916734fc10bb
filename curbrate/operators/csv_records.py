"""Parse CSV records (see `sources.csv_files`) into readings and infer column types."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curbrate.functions.csv_text import is_well_quoted, split_fields, unquote
from curbrate.functions.parsing import FIELD_TYPES, infer_field_type, whole_number
from curbrate.operators.csv_lines import (
    BLOCK_KEYS,
    over_preceding_blocks,
    cumulative_in_block,
)
from curbrate.operators.projection import computed_once

# Maps the headers of an uploaded file to output column names.
HEADERS = {
    "SystemCodeNumber": "system_code_number",
    "LastUpdatedDate": "last_updated_date",
    "LastUpdatedTime": "last_updated_time",
    "Occupancy": "occupancy",
    "Capacity": "capacity",
    "QueueLength": "queue_length",
    "TrafficConditionNearby": "traffic_condition_nearby",
    "IsSpecialDay": "is_special_day",
    "VehicleType": "vehicle_type",
}
_COUNT_COLUMNS = ("occupancy", "capacity", "queue_length", "is_special_day")
_VALUE_TYPES = FIELD_TYPES[1:]

# Limit on headers that get their own column, since headerless files can add any number of names.
MAX_COLUMNS = 1_000
# Overflow column for the fields of all remaining headers.
RARE_FIELDS = "rare_fields"


def validate_records(records: DataFrame) -> DataFrame:
    """Return one row per `record`, with its `fields` and its rejection `reason`, if any.

    A file without records keeps one row, in which all three are null.
    """
    record = col("record")
    is_oversize = col("is_oversize")
    reason = (
        when(is_oversize, "oversize")
        .when(~is_well_quoted(record), "quoting")
        .when(array_size("fields") != size("header"), "field_count")
    )
    header_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in HEADERS)
    )
    return (
        records.withColumn("known_places", header_indices)
        .select("*", posexplode_outer("records").alias("index", "record"))
        .withColumn("position", col("position") + col("index"))
        .drop("records", "index")
        .transform(computed_once, "fields", when(~is_oversize, split_fields(record)))
        .transform(computed_once, "reason", reason)
    )


def is_accepted() -> Column:
    """Return whether a row from `validate_records` holds a valid record."""
    return isnotnull("fields") & isnull("reason")


def _field_text(index: Column) -> Column:
    return nullif(unquote(get("fields", index)), lit(""))


def parse_readings(validated: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse accepted rows from `validate_records` into raw readings, including any `extra_cols`.

    Missing or empty fields become null.
    """
    return parse_fields(validated.filter(is_accepted()), *extra_cols)


def parse_fields(validated: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse every row from `validate_records`, accepted or not, to the `parse_readings` schema."""
    known_cols = [
        _field_text(col("known_places")[index]).alias(name)
        for index, name in enumerate(HEADERS.values())
    ]
    parsed = validated.select("file_id", *known_cols, *extra_cols)
    return parsed.withColumns(
        {name: whole_number(col(name)) for name in _COUNT_COLUMNS}
    )


def find_malformed_records(validated: DataFrame) -> DataFrame:
    """Return rows from `validate_records` with invalid quoting or the wrong number of fields.

    Also includes the lines of oversize records. Order by `block` and `position` to reassemble them.
    """
    return validated.filter(isnotnull("reason")).select(
        "file_id",
        "file_name",
        "record",
        "reason",
        array_size("fields").alias("field_count"),
        size("header").alias("expected_count"),
        "block",
        "position",
    )


def infer_column_types(
    validated: DataFrame, keys: Iterable[str] = ("file_id",)
) -> DataFrame:
    """Return each column's `inferred_type` and its non-empty and empty field counts per `keys`."""
    field = col("field")
    return (
        validated.withColumn("fields", when(is_accepted(), col("fields")))
        .select("file_id", "fields", posexplode("header").alias("place", "column_name"))
        .filter(col("column_name").isNotNull())
        .withColumn("field", unquote(get("fields", col("place"))))
        .groupBy(*keys, "column_name")
        .agg(
            lit(list(FIELD_TYPES))[F.max(infer_field_type(field))].alias(
                "inferred_type"
            ),
            count_if(field != "").alias("filled_fields"),
            count_if(field == "").alias("empty_fields"),
        )
    )


def summarize_type_drift(column_types: DataFrame) -> DataFrame:
    """Count files and fields per column name and type in the output of `infer_column_types`."""
    return column_types.groupBy("column_name", "inferred_type").agg(
        count("*").alias("files"),
        F.sum("filled_fields").alias("filled_fields"),
        F.sum("empty_fields").alias("empty_fields"),
    )


def parse_readings_with_all_columns(
    validated: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Like `parse_readings`, but add a per-file `record_no` and a column for every header.

    Column types are inferred across all files. Each column is named `csv_` plus its sanitized
    header, with the original header in its metadata. Beyond `max_columns` headers, the sparsest
    overflow into `RARE_FIELDS`, an array of (`column_name`, `inferred_type`, `text`) structs.
    """
    column_types = infer_column_types(validated, keys=())
    most_populated = column_types.orderBy(desc("filled_fields"), "column_name").take(
        max_columns + 1
    )
    common_types = dict(row[:2] for row in most_populated[:max_columns])
    columns, used_names = [], set()
    for header, data_type in sorted(common_types.items()):
        name = f"csv_{re.sub('[^A-Za-z0-9]', '_', header)}"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        text = _field_text(array_position("header", header).cast("int") - 1)
        typed_col = text.cast(data_type if data_type in _VALUE_TYPES else "string")
        columns.append(typed_col.alias(name, metadata={"header": header}))

    accepted = validated.filter(is_accepted())
    block_offset = over_preceding_blocks(F.sum("count")).alias("earlier")
    numbered = accepted.join(
        accepted.groupBy(*BLOCK_KEYS).count().select(*BLOCK_KEYS, block_offset),
        BLOCK_KEYS,
    )
    record_no = col("earlier") + cumulative_in_block(row_number())
    numbered = numbered.withColumn("record_no", record_no)
    if len(most_populated) > max_columns:
        rare_types = column_types.filter(~col("column_name").isin(list(common_types)))
        numbered = numbered.join(
            _explode_typed_fields(numbered, rare_types),
            ["file_id", "record_no"],
            "left",
        )
        columns.append(RARE_FIELDS)
    return parse_readings(numbered, "record_no", *columns)


def _explode_typed_fields(records: DataFrame, column_types: DataFrame) -> DataFrame:
    field = struct("column_name", "inferred_type", "text")
    return (
        records.select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("text", _field_text(col("place")))
        .filter(isnotnull("text"))
        .join(column_types, "column_name")
        .groupBy("file_id", "record_no")
        .agg(sort_array(collect_list(field)).alias(RARE_FIELDS))
    )


def extract_extra_fields(readings: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the non-empty fields with unknown headers from `parse_readings_with_all_columns`.

    Each row has `id_cols`, `column_name`, `inferred_type`, and the value in the column for its
    type. A record without extra fields yields one row that is null apart from `id_cols`.
    """

    def build_entry(
        header: Column, data_type: Column, values: Mapping[str, Column]
    ) -> Column:
        value_cols = (
            lit(values.get(t)).cast(t).alias(f"{t}_value") for t in _VALUE_TYPES
        )
        return struct(
            header.alias("column_name"), data_type.alias("inferred_type"), *value_cols
        )

    def build_rare_entry(field: Column) -> Column:
        header = field.column_name
        data_type = field.inferred_type
        values = {t: when(data_type == t, field.text) for t in _VALUE_TYPES}
        return when(~header.isin(*HEADERS), build_entry(header, data_type, values))

    # The null placeholder sets the array's element type when there are no other entries.
    entries = [when(lit(False), build_entry(lit(""), lit(""), {}))]
    for column in readings.schema:
        if (header := column.metadata.get("header")) not in (None, *HEADERS):
            value, data_type = col(column.name), column.dataType.simpleString()
            entry = build_entry(lit(header), lit(data_type), {data_type: value})
            entries.append(when(value.isNotNull(), entry))
    fields = array(*entries)
    if RARE_FIELDS in readings.columns:
        fields = concat(
            fields, coalesce(transform(RARE_FIELDS, build_rare_entry), array())
        )
    return readings.select(*id_cols, inline_outer(array_compact(fields)))
