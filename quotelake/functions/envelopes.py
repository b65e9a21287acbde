"""JSON parsing and serialization for responses and bronze envelopes."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from quotelake.functions.columns import ColumnOrName, as_column
from quotelake.functions.times import format_utc
from quotelake.schemas import ENVELOPE, ENVELOPE_HEADER, PAYLOAD

KEY_PREFIX = "market_data/spot"

_PAYLOAD_MEMBER = ',"raw_payload":'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The key is random so crafted input cannot close the `parse_json_strict` wrapper and appear valid.
_SENTINEL_KEY = f"k{uuid4().hex[:20]}"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"(?U)\S")


def parse_json_strict(text: ColumnOrName, schema: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value that matches `schema`.

    Plain `from_json` returns partial results on a parse error and ignores trailing content. To
    detect both, the text is parsed inside a wrapper. It is valid only if it yields exactly one
    array element, adds no keys, and the parser reaches the end of the wrapper without an error.
    """
    members_type = MapType(StringType(), ArrayType(schema))
    wrapper_schema = (
        StructType().add(_SENTINEL_KEY, members_type).add("fault", StringType())
    )
    prefix = f'{{"{_SENTINEL_KEY}":{{"values":['
    suffix = f',null],"{_SENTINEL_KEY}":[]}}}}'
    wrapped_json = F.concat(F.lit(prefix), text, F.lit(suffix))

    def is_valid(parsed: Column) -> Column:
        members = parsed[_SENTINEL_KEY]
        has_expected_keys = F.map_keys(members) == F.lit(["values", _SENTINEL_KEY])
        return (
            parsed["fault"].isNull()
            & has_expected_keys
            & (F.size(members["values"]) == 2)
        )

    valid_results = F.filter(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON)), is_valid
    )
    return F.get(valid_results, 0)[_SENTINEL_KEY]["values"][0]


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one well-formed JSON object, regardless of its fields."""
    return parse_json_strict(text, StructType()).isNotNull()


def parse_payload(body: ColumnOrName) -> Column:
    """Parse a response body as asset -> measure -> number; null if a non-null leaf is not numeric."""
    return parse_json_strict(body, PAYLOAD)


def parse_envelope(text: ColumnOrName) -> Column:
    """Parse a bronze line into a struct; return null unless it is a well-formed JSON object.

    An invalid payload becomes null, but the envelope's source and timestamp are preserved. Only
    lines that fail the full parse are parsed a second time.
    """
    header = parse_json_strict(text, ENVELOPE_HEADER).withField(
        "raw_payload", F.lit(None).cast(PAYLOAD)
    )
    return F.coalesce(parse_json_strict(text, ENVELOPE), header)


def to_single_line(json_text: ColumnOrName) -> Column:
    """Collapse valid JSON to one line. This is lossless, as JSON strings have no raw line breaks."""
    return F.regexp_replace(json_text, r"[\r\n]\s*", "")


def build_envelope_line(header: Column, payload_text: ColumnOrName) -> Column:
    """Serialize `header` as a JSON object, embedding `payload_text` verbatim as `raw_payload`."""
    envelope_prefix = F.regexp_replace(F.to_json(header), r"\}\z", _PAYLOAD_MEMBER)
    return F.concat(envelope_prefix, payload_text, F.lit("}"))


def split_envelope_line(line: ColumnOrName) -> tuple[Column, Column]:
    """Split a line from `build_envelope_line` into its header and payload JSON strings."""
    header = F.concat(F.substring_index(line, _PAYLOAD_MEMBER, 1), F.lit("}"))
    return header, F.regexp_extract(line, rf"(?s){_PAYLOAD_MEMBER}(.*)\}}\z", 1)


def snapshot_key(
    timestamp: ColumnOrName, poll_id: ColumnOrName, prefix: str = KEY_PREFIX
) -> Column:
    """Build the lineage key `<prefix>/prices_YYYYMMDD_HHMMSS_<6 hex>.json`.

    The hex suffix is a hash of `poll_id`, so the key is stable across task retries and reruns.
    """
    formatted_time = F.translate(format_utc(timestamp), " -:", "_")
    suffix = F.substring(F.md5(as_column(poll_id).cast("string")), 1, 6)
    return F.concat(
        F.lit(f"{prefix}/prices_"), formatted_time, F.lit("_"), suffix, F.lit(".json")
    )
