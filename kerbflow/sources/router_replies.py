"""Parsing of an external routing service's response log.

A request has no trip ID: it consists of four coordinates, a `vehicle` profile and a `req_type`,
which is 'json' for distance and time or 'gpx' for the track.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    desc,
    from_xml,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
)

from kerbflow.functions.evaluation import evaluate_once
from kerbflow.functions.text import decimal_number
from kerbflow.operators.ranking import first_per_group
from kerbflow.sources.documents import (
    json_integer,
    json_number,
    json_value,
    with_document,
)

ENDPOINT_COLUMNS = ("lat_start", "lon_start", "lat_end", "lon_end")
PROFILES = ("car", "bike", "foot")

_GPX_SCHEMA = """
    gpx array<struct<trk: array<struct<trkseg: array<struct<
        trkpt: array<struct<_lat: string, _lon: string>>>>>>>>,
    _VALUE string,
    _corrupt_record string
"""
_XML_PROLOG_PATTERN = r"""(?x) \A \uFEFF?
    (?: <\?xml \s+ version \s*=\s* (["']) 1\.[0-9]+ \1
        (?: \s+ encoding \s*=\s* (["']) [A-Za-z][\w.-]* \2 )?
        (?: \s+ standalone \s*=\s* (["']) (?:yes|no) \3 )? \s* \?> )?
    (?: \s* <!DOCTYPE [^>\[]* > )?"""
# Fast path for the layout that routers use for nearly all tracks. A matching document is
# well-formed, and a regex extracts its points several times faster than the XML parser.
_SIMPLE_GPX_PATTERN = r"""(?x) \A (?: <\?xml \x20 version="1\.0" (?: \x20 encoding="(?i:UTF-8)" )?
        (?: \x20 standalone="(?:yes|no)" )? \x20* \?> )? [\x20\t\r\n]*
    <gpx (?: [\x20\t\r\n]+ ([a-z]+) = "[\x20-\x7E&&[^"<&]]*" (?! [^<]* \s \1 = ) )*+ > \s*
    <trk> \s* (?: <name> [\w\x20]* </name> )? \s* <trkseg>
    (?: \s*+ <trkpt\x20lat="[-0-9.]++"\x20lon="[-0-9.]++"
        (?: /> | > (?: <ele> [-0-9.]++ </ele> )?+ (?: <time> [-0-9:.TZ]++ </time> )?+ </trkpt> ) )*+
    \s* </trkseg> \s* </trk> \s* </gpx> \s* \z"""


def get_latest_responses(
    responses: DataFrame, req_type: str, profile: str | None = None
) -> DataFrame:
    """Return the latest response per `req_type` request, even if only an older one succeeded.

    If `profile` is given, the result is partitioned by the endpoints only, ready to join on them.
    """
    filtered_df = responses.filter(col("req_type") == req_type)
    key_cols = [*ENDPOINT_COLUMNS, "vehicle"]
    if profile is not None:
        filtered_df = filtered_df.filter(col("vehicle") == profile)
        key_cols = ENDPOINT_COLUMNS
    return first_per_group(
        filtered_df, key_cols, [desc("fetched_at"), desc("response_id")]
    )


def parse_route_details(responses: DataFrame) -> DataFrame:
    """Replace a JSON `body` with its first path's `distance` (m) and `time` (ms), or two nulls."""
    parsed_df = with_document(responses, "body").withColumns(
        {
            "distance": json_number(json_value("document", "$.paths[0].distance")),
            "time": json_integer(json_value("document", "$.paths[0].time")),
        }
    )
    is_complete = col("distance").isNotNull() & col("time").isNotNull()
    return parsed_df.drop("body", "document").withColumns(
        {name: when(is_complete, col(name)) for name in ("distance", "time")}
    )


def get_latest_route_details(responses: DataFrame) -> DataFrame:
    """Return the latest road distance and travel time per JSON request; null if routing failed."""
    return parse_route_details(get_latest_responses(responses, "json")).select(
        "response_id", *ENDPOINT_COLUMNS, "vehicle", "distance", "time"
    )


def parse_gpx_tracks(responses: DataFrame) -> DataFrame:
    """Replace a GPX `body` with the `line` of (`lon`, `lat`) vertices in its first track segment.

    Responses with no such points, a malformed document or an invalid point are dropped.
    """
    line = when(
        col("body").rlike(_SIMPLE_GPX_PATTERN), _extract_points_with_regex()
    ).otherwise(_extract_points_with_xml_parser())
    is_valid = (
        "size(line) > 0 AND forall(line, p -> abs(p.lon) + abs(p.lat) < double('inf'))"
    )
    return (
        responses.withColumn("line", evaluate_once(line)).drop("body").filter(is_valid)
    )


def get_latest_tracks(responses: DataFrame) -> DataFrame:
    """Return the `line` for each GPX request whose latest response contains a valid track."""
    return parse_gpx_tracks(get_latest_responses(responses, "gpx"))


def _extract_points_with_regex() -> Column:
    return arrays_zip(
        regexp_extract_all("body", lit('<trkpt lat="[^"]*" lon="([^"]*)')).alias("lon"),
        regexp_extract_all("body", lit('<trkpt lat="([^"]*)')).alias("lat"),
    ).try_cast("array<struct<lon: double, lat: double>>")


def _parse_vertex(point: Column) -> Column:
    return struct(
        *(decimal_number(trim(point[f"_{c}"])).alias(c) for c in ("lon", "lat"))
    )


def _extract_points_with_xml_parser() -> Column:
    def extract_points(response: Column) -> Column:
        segment = response
        for element in ("gpx", "trk", "trkseg"):
            segment = get(segment[element], 0)
        points = transform(segment["trkpt"], _parse_vertex)
        is_single_document = (size(response["gpx"]) == 1) & response["_VALUE"].isNull()
        return when(is_single_document & response["_corrupt_record"].isNull(), points)

    # Wrap the document in a root element so that any trailing content is parsed too.
    document = substr(
        "body", length(regexp_extract("body", _XML_PROLOG_PATTERN, 0)) + 1
    )
    wrapped = concat(lit("<reply>"), document, lit("</reply>"))
    response = from_xml(wrapped, _GPX_SCHEMA, {"ignoreNamespace": "true"})
    return transform(array(response), extract_points)[0]
