"""Test text line parsing and message serialization. The malformed inputs below are synthetic."""

import gzip
import math

from curbflow.plans.ingest import ride_messages_encode
from curbflow.schemas import RIDE_SCHEMA
from curbflow.session import overridden
from curbflow.sources.datasets import read_table
from curbflow.sources.feeds import Feed
from curbflow.sources.lines import parse_lines, select_valid_events
from curbflow.sources.messages import decode_messages, encode_rides
from curbflow.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.events import as_line, at_minute, end, frame, start, collect_tuples

VALID_FIELDS = {
    "ride_id": {"-9223372036854775808": -(2**63), "+007": 7, " \t\r": None},
    "event_time": {
        "2024-04-03T20:01:00-04:00": at_minute(1),
        "2024-04-04T00:00:01.5Z": at_minute(0.025),
    },
    "is_start": {"tRUe": True, " FALSE\t": False},
    "start_lon": {"-7.4E+1": -74.0, ".5": 0.5, "3": 3.0, "-Infinity": -math.inf},
    "seq": {"5\r": 5},
}
INVALID_FIELDS = {
    "ride_id": ["9223372036854775808", "1.0", "1e3", "1L", "１", "1 2", '"1"', "\f1"],
    "event_time": [
        "2024-02-30T00:00:00Z",
        "2024-04-04T24:00:00Z",
        "2024-04-04T00:00:60Z",
        "2024-04-04 00:00:00Z",
        "2024-04-04T00:00:00",
        "2024-04-04T00:00:00.1234567Z",
        "2024-04-04T00:00:00+01:61",
    ],
    "is_start": ["t", "1", "yes"],
    "start_lon": ["nan", "inf", "1d", "0x1p3", "−73.9", "1e", "9" * 50_000 + "x"],
    "seq": ["", "1,2", "1\n"],
}

VALID_VALUES = [
    b'{"seq":1}',
    b' {\n"ride_id" : null, "seq":1, "SEQ":"x", "meter":{"seq":[{}],"a":1,"a":2}}\r\n',
    '{"seq":1,"start_lon":"NaN","end_lon":"-Infinity","end_lat":4,"note":"café INF"}'.encode(),
    b'{"seq":1,"event_time":"2024-04-04T00:00:00-04:00","fault":"x","items":3}',
]
INVALID_VALUES = [
    b" ",
    b"null",
    b'"ping"',
    b"{}",
    b'[{"seq":1}]',
    b'{"seq":1',
    b'{"seq":1} x',
    b'{"seq":1}]',
    b'{"seq":1}{"seq":2}',
    b'{"seq":1},{"seq":2}',
    b'{"seq":1},{}]} junk',
    b'{"seq":1},null]}',
    b'{"seq":1},{}],"x":[{}',
    b'{"seq":1}],"items":[{"seq":2}',
    b'{"seq":1,}',
    b"{'seq':1}",
    b'{"seq":"1"}',
    b'{"seq":1.0}',
    b'{"seq":1,"ride_id":9223372036854775808}',
    b'{"seq":1,"ride_id":""}',
    b'{"seq":1,"is_start":"true"}',
    b'{"seq":1,"start_lon":"1.5"}',
    b'{"seq":1,"start_lon":NaN}',
    b'{"seq":1,"start_lon":"INF"}',
    b'{"seq":1,"start_lon":"+Infinity"}',
    b'{"seq":1,"event_time":1712188800}',
    b'{"seq":1,"event_time":"2024-04-31T00:00:00Z"}',
    b'{"seq":1,"note":"\xff"}',
    b'{"seq":1,"note":NaN}',
]


def parse_ride_lines(spark, lines):
    return parse_lines(
        spark.createDataFrame([(line,) for line in lines], "line_text string"),
        RIDE_SCHEMA,
    )


def make_line_with_field(field, text):
    return as_line(start(1, 0)._replace(**{field: text}))


def test_valid_field_formats_parse_to_expected_values(spark):
    cases = [
        (field, *case)
        for field, examples in VALID_FIELDS.items()
        for case in examples.items()
    ]
    rows = (
        parse_ride_lines(
            spark, [make_line_with_field(field, text) for field, text, _ in cases]
        )
        .toArrow()
        .to_pylist()
    )
    for row, (field, text, value) in zip(rows, cases, strict=True):
        assert (row["status"], row[field]) == ("ok", value), text


def test_blank_header_and_malformed_lines_get_status_and_null_fields(spark):
    expected = {
        "": "blank",
        " \t\r": "blank",
        " ride_id ,x": "header",
        "ride_id": "header",
    }
    invalid_lines = [
        make_line_with_field(field, text)
        for field, texts in INVALID_FIELDS.items()
        for text in texts
    ]
    expected |= dict.fromkeys([",", "ride_ids,x", "1;2", *invalid_lines], "malformed")
    rows = collect_tuples(parse_ride_lines(spark, expected))
    assert {row[0]: row[1] for row in rows} == expected
    assert {row[2:] for row in rows} == {(None,) * 9}


def test_message_statuses(spark):
    expected = {None: "empty", b"": "empty"}
    expected |= dict.fromkeys(VALID_VALUES, "ok") | dict.fromkeys(
        INVALID_VALUES, "malformed"
    )
    rows = collect_tuples(
        decode_messages(
            spark.createDataFrame([(value,) for value in expected], "msg_value binary")
        )
    )
    assert {row[0]: row[1] for row in rows} == expected
    assert {row[2:] for row in rows if row[1] != "ok"} == {(None,) * 9}


def test_extreme_values_round_trip_exactly(spark):
    distances = [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        None,
    ]
    events = [end(2**63 - 1, 1 / 60e6, distance) for distance in distances]
    events.append(
        start(None, 0)._replace(
            event_time=at_minute(0).replace(year=1500), is_start=None
        )
    )
    rides = frame(spark, events)
    decoded = decode_messages(encode_rides(rides))
    assert repr(collect_tuples(select_valid_events(decoded, RIDE_SCHEMA))) == repr(
        collect_tuples(rides)
    )
    assert {row.msg_key for row in decoded.select("msg_key").collect()} == {
        b"9223372036854775807",
        None,
    }


def test_ride_history_round_trips_through_messages(spark, week_dir):
    messages = ride_messages_encode(spark, week_dir).selectExpr(
        "binary(msg_value) AS msg_value"
    )
    assert_same_rows(
        select_valid_events(decode_messages(messages), RIDE_SCHEMA),
        read_table(spark, week_dir, "rides"),
    )


def test_quarantined_lines_are_numbered_across_splits_and_in_compressed_files(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    text = "\n".join(
        f"bad\r{n}" if n % 50 == 0 else as_line(start(n, 0)) for n in range(1, 401)
    )
    (input_dir / "a.txt").write_text(text)
    (input_dir / "b.txt.gz").write_bytes(gzip.compress(text.encode()))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert (
            Feed(spark, str(input_dir), RIDE_SCHEMA, "text").read(quarantine).count()
            == 2 * 392
        )
    actual = [
        (row.file_path.rpartition("/")[2], row.line_no, row.line_text)
        for row in quarantine.read().collect()
    ]
    assert sorted(actual) == [
        (name, n, f"bad\r{n}")
        for name in ("a.txt", "b.txt.gz")
        for n in range(50, 401, 50)
    ]
