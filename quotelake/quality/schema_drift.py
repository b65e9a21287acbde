"""Schema drift detection: observed bronze fields and when each was first and last seen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName, let
from quotelake.functions.envelopes import is_json_object
from quotelake.layers.bronze import is_upload_complete
from quotelake.sources.scratch import materialize

# Initial scan depth (envelope, asset, measure). The scan is repeated if it finds deeper nesting.
_EXPECTED_DEPTH = 3
_JSON_OBJECT_SCHEMA = "map<string, variant>"
_OCCURRENCE_COLS = ("n", "first_stored_at", "last_stored_at")

# Each match resumes at the previous one and captures whole tokens, so it never starts in a string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DIGITS_PATTERN = r"(?<=[.eE]|[eE][+-])\d++|[1-9]\d*+|0(?!\d)"
_NEXT_DIGITS_PATTERN = (
    rf'\G(?<kept>(?:[^"\d]++|{_STRING_PATTERN})*+)(?:{_DIGITS_PATTERN})'
)
_NEXT_PLAIN_STRING_PATTERN = (
    rf'\G(?<kept>(?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+)"[^"\\\x00-\x1f]*+"'
)


def infer_observed_schema(objects: DataFrame) -> DataFrame:
    """Return one row per field path, at any depth, in the fully uploaded, well-formed objects.

    Each row has the common type of the path's values, its occurrence and null counts, and the
    first and last time an object containing it was stored. Arrays are not traversed.
    """
    shapes = (
        objects.filter(is_upload_complete())
        .groupBy(mask_json_values("raw_text").alias("shape"))
        .agg(
            F.count("*").alias("n"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    parsed = F.when(is_json_object("shape"), F.try_parse_json("shape"))
    documents = shapes.withColumn("value", parsed)
    depth = _EXPECTED_DEPTH
    field_counts = materialize(_count_fields(documents, depth))
    while not field_counts.filter("has_unread_members").isEmpty():
        depth *= 2
        field_counts = materialize(_count_fields(documents, depth))

    field_type = F.col("kind")
    common_type = (
        F.when(F.min(field_type) == F.max(field_type), F.min(field_type))
        .when(F.bool_and(field_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return field_counts.groupBy("path").agg(
        common_type.alias("inferred_type"),
        F.sum("n").alias("n_present"),
        F.sum(F.when(field_type.isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.min("first_stored_at").alias("first_stored_at"),
        F.max("last_stored_at").alias("last_stored_at"),
    )


def mask_json_values(text: ColumnOrName) -> Column:
    """Mask JSON digit runs with 1 and string values with "", keeping keys, types and syntax errors.

    Nearly all envelopes reduce to a few distinct shapes, so only those need to be parsed.
    """
    digits_masked = F.regexp_replace(text, _NEXT_DIGITS_PATTERN, "${kept}1")
    return F.regexp_replace(digits_masked, _NEXT_PLAIN_STRING_PATTERN, '${kept}""')


def _count_fields(documents: DataFrame, max_depth: int) -> DataFrame:
    """Count fields by path and type down to `max_depth`, in one pass over the documents."""
    fields = documents.select(
        *_OCCURRENCE_COLS, F.inline(_extract_fields(F.col("value"), F.lit("")))
    )
    path, value = F.col("path"), F.col("value")
    for _ in range(max_depth - 1):
        parent = F.array(
            F.struct(path, "kind", F.lit(None).cast("variant").alias("value"))
        )
        children = _extract_fields(value, F.concat(path, F.lit(".")))
        expanded = F.when(value.isNull(), parent).otherwise(F.concat(parent, children))
        fields = fields.select(*_OCCURRENCE_COLS, F.inline(expanded))
    return fields.groupBy("path", "kind").agg(
        F.sum("n").alias("n"),
        F.min("first_stored_at").alias("first_stored_at"),
        F.max("last_stored_at").alias("last_stored_at"),
        F.bool_or(value.isNotNull()).alias("has_unread_members"),
    )


def _extract_fields(json_object: Column, prefix: Column) -> Column:
    """Return each field's `path` and type (`kind`), plus its `value` if it is a nested object."""

    def describe_field(entry: Column) -> Column:
        field_value = entry["value"]
        is_object = field_value.try_cast("struct<>").isNotNull()
        return F.struct(
            F.concat(prefix, entry["key"]).alias("path"),
            F.when(is_object, "struct")
            .otherwise(_infer_leaf_type(field_value))
            .alias("kind"),
            F.when(is_object, field_value).alias("value"),
        )

    return F.transform(
        F.map_entries(json_object.cast(_JSON_OBJECT_SCHEMA)), describe_field
    )


def _infer_leaf_type(field_value: Column) -> Column:
    """Return the type of a non-object JSON value, or null for a JSON null."""

    def normalise_type(type_name: Column) -> Column:
        base_type = F.when(
            type_name != "VOID", F.lower(F.substring_index(type_name, "<", 1))
        )
        return F.when(type_name.startswith("DECIMAL"), "double").otherwise(base_type)

    return let(F.schema_of_variant(field_value), normalise_type)
