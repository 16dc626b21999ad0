"""Tests for parsing router responses, snapshots and weather files. Malformed inputs are synthetic."""

from datetime import date, datetime

from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.router_replies import get_latest_route_details, get_latest_tracks
from kerbflow.sources.snapshots import parse_snapshots, explode_snapshot_entries
from tests.support import make_df, collect_sorted

RESPONSE_SCHEMA = """response_id bigint, lat_start double, lon_start double, lat_end double,
    lon_end double, vehicle string, req_type string, fetched_at timestamp_ntz, body string"""
NOON = datetime(2023, 5, 1, 12)
POINT = '<trkpt lat="1" lon="2"/>'
OTHER = '<trkpt lat="3" lon="4"/>'


def make_responses_df(spark, req_type, bodies):
    rows = [
        (n, n, 0, 0, 0, "car", req_type, NOON, body) for n, body in enumerate(bodies)
    ]
    return make_df(spark, rows, RESPONSE_SCHEMA)


def make_gpx_track(points: str) -> str:
    return f"<gpx><trk><trkseg>{points}</trkseg></trk></gpx>"


def test_route_details_require_valid_first_path(spark):
    path = '{"distance": 500, "time": 7}'
    valid_bodies = [
        f'{{"paths": [{path}, {{"distance": "far"}}, 3]}}',
        f' \n{{"a": 1, "a": 2, "paths": [{path}]}}\n',
        '{"paths": [{"distance": 5e2, "time": 7}]}',
    ]
    invalid_bodies = [
        f'{{"paths": [{path}]}} and more',
        f'{{"paths": [{path}]}}, "end of document"] and more',
        f'{{"paths": [{path}]',
        f'[{{"paths": [{path}]}}]',
        f'{{"paths": [{{}}, {path}]}}',
        f'{{"paths": {path}}}',
        '{"paths": [{"distance": "500", "time": 7}]}',
        '{"paths": [{"distance": 500, "time": 7.5}]}',
        '{"paths": [{"distance": 500, "time": "7"}]}',
        '{"paths": [{"distance": true, "time": 7}]}',
        '{"paths": [{"distance": 500}]}',
        None,
    ]
    actual = collect_sorted(
        get_latest_route_details(
            make_responses_df(spark, "json", valid_bodies + invalid_bodies)
        ),
        "response_id",
        "distance",
        "time",
    )
    assert [row[1:] for row in actual] == [(500, 7)] * len(valid_bodies) + [
        (None, None)
    ] * len(invalid_bodies)


def test_latest_response_is_kept_even_if_it_failed(spark):
    request = (0, 0, 1, 1, "car", "json")
    valid_body = '{"paths": [{"distance": 1, "time": 1}]}'
    rows = [
        (9, *request, NOON.replace(hour=1), valid_body),
        (1, *request, NOON, valid_body),
    ]
    rows += [(2, *request, NOON, "busy")] * 2
    assert collect_sorted(
        get_latest_route_details(make_df(spark, rows, RESPONSE_SCHEMA)),
        "response_id",
        "distance",
    ) == [(2, None)]


def test_parses_only_first_segment_of_well_formed_track(spark):
    valid_bodies = [
        make_gpx_track(POINT),
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        + make_gpx_track(POINT).replace("<gpx", '<gpx xmlns="u"'),
        "<?xml version='1.0'?>"
        + make_gpx_track("<trkpt lon='2e0' lat=' 1 '><ele>5</ele></trkpt>"),
        make_gpx_track(f"{POINT}<!-- {OTHER} -->") + "<!-- done -->\n",
        make_gpx_track(f"{POINT}</trkseg><trkseg>{OTHER}"),
        make_gpx_track(f"{POINT}</trkseg></trk><trk><trkseg>{OTHER}"),
        make_gpx_track(POINT).replace("<trk>", '<wpt lat="9" lon="9"/><trk>'),
        '<g:gpx xmlns:g="u"><g:trk><g:trkseg><g:trkpt lat="1" lon="2"/></g:trkseg></g:trk></g:gpx>',
    ]
    invalid_bodies = [
        make_gpx_track(""),
        make_gpx_track(f"</trkseg><trkseg>{POINT}"),
        make_gpx_track(POINT + '<trkpt lat="1"/>'),
        make_gpx_track(POINT + '<trkpt lat="NaN" lon="1"/>'),
        make_gpx_track(POINT + '<trkpt lat="1.2.3" lon="1"/>'),
        make_gpx_track('<trkpt lat="1d" lon="2"/>'),
        make_gpx_track('<trkpt lat="0x1p3" lon="2"/>'),
        make_gpx_track(POINT).replace("<gpx", '<gpx a="1" b="3" a="2"'),
        '<?xml version="1.0" version="1.0"?>' + make_gpx_track(POINT),
        make_gpx_track(POINT)[:-1],
        make_gpx_track(POINT) + "trailing",
        make_gpx_track(POINT) * 2,
        make_gpx_track(POINT).replace("</trkseg>", ""),
        "Router is busy",
        "",
        None,
    ]
    tracks = get_latest_tracks(
        make_responses_df(spark, "gpx", valid_bodies + invalid_bodies)
    )
    assert collect_sorted(tracks, "response_id", "line") == [
        (n, [(2, 1)]) for n in range(len(valid_bodies))
    ]


def test_long_track_is_not_truncated(spark):
    tracks = get_latest_tracks(
        make_responses_df(spark, "gpx", [make_gpx_track(POINT * 50_000)])
    )
    assert tracks.selectExpr("size(line)").first()[0] == 50_000


def test_entries_preserve_precision_and_use_first_non_null_field_alias(spark):
    entry = """{"bike_id": null, "bikeId": 123456789012345678901, "lat": 44.34921833333333,
        "lon": 1e999, "is_reserved": "2", "isReserved": 1, "isDisabled": "true", "name": " x "}"""
    body = f'{{"last_updated": 1, "last_updated": 1, "data": {{"bikes": [{entry}]}}}}'
    snapshots = parse_snapshots(
        make_df(spark, [("f/bikes/a.json", body)], "file_path string, body string"),
        make_df(spark, [("p", "f")], "provider string, folder string"),
    )
    actual = collect_sorted(
        explode_snapshot_entries(snapshots),
        "bike_id",
        "lat",
        "lon",
        "is_reserved",
        "is_disabled",
        "name",
    )
    assert actual == [
        ("123456789012345678901", 44.34921833333333, None, None, 1, " x ")
    ]


def test_reads_weather_from_station_csv_export(spark, tmp_path):
    header = "STATION,NAME,LATITUDE,LONGITUDE,ELEVATION,DATE,AWND,PRCP,SNOW,SNWD,TMAX,A,B,C,D,E,F"
    days = ["1/5/2020,4.5,0.1,0,0,40", "01/05/2020,,0.3,0,0,NaN", "2/30/2020,1,1,0,0,1"]
    lines = [header, *(f'X1,"FIELD, ZZ",1,2,3,{day},1,,,,,' for day in days), "," * 16]
    (tmp_path / "daily_weather.csv").write_text("\r\n".join(lines))
    assert collect_sorted(Warehouse(spark, str(tmp_path)).weather()) == [
        (date(2020, 1, 5), 4.5, 0.3, 40)
    ]
