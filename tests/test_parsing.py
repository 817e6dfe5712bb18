"""Test field, payload and line parsing. All malformed inputs are synthetic."""

import json
import random
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import array, col

from lanewise import schemas
from lanewise.functions.fields import as_finite_number, as_integer, as_number, as_time
from lanewise.functions.names import fold_name, mask_non_ascii
from lanewise.functions.payloads import decode_payload, encode_payload
from lanewise.sources import formats
from tests.building import make_df, make_message, make_reading_line
from tests.comparing import assert_same_rows

INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "+",
    "1e",
    "1.0d",
    "2f",
    "1_000",
    "0x10",
    "1 2",
    "5\r",
    "5\n",
    "٣",
]
INVALID_TIMESTAMPS = [
    "2025",
    "2025-05-19 05:00:00",
    "2025-02-29T00:00:00",
    "2025-05-19T24:00:00",
]
INVALID_TIMESTAMPS += [
    "2025-05-19T05:00:60",
    " 2025-05-19T05:00:00",
    "2025-05-19T05:00:00Z",
    "",
]
INVALID_LITERALS = [
    None,
    "",
    '"',
    "a,b",
    '"a',
    ' "a"',
    '"a" ',
    '"a","b"',
    '"a\n"',
    r'"\x"',
    r'"\u12"',
]
INVALID_LITERALS += ['{"ping": 1}', '["a"]', "12", "null", "'a'", r'"a\"']

PARSER_CASES = {
    as_number: {
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        "2.5e+01": 25.0,
        " \t-7 ": -7.0,
        "1e999": inf,
    }
    | {"nan": nan, "-NaN": nan, "+inf": inf, "-INFINITY": -inf}
    | dict.fromkeys(INVALID_NUMBERS),
    as_finite_number: {"-0.5": -0.5}
    | dict.fromkeys(["nan", "-nan", "inf", "1e999", *INVALID_NUMBERS]),
    as_integer: {
        "+007": 7,
        "\t-1 ": -1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    | dict.fromkeys(["7.0", "1e3", "nan", str(2**63), *INVALID_NUMBERS]),
    as_time: {"2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    | dict.fromkeys(INVALID_TIMESTAMPS),
    decode_payload: {
        '""': "",
        r'"\n"': "",
        '"a"': "a",
        r'"a\n\n"': "a\n",
        r'"a\\n"': r"a\n",
    }
    | {r'"\/åø🚧\u000a"': "/åø🚧"}
    | dict.fromkeys(INVALID_LITERALS),
    mask_non_ascii: {
        "Åvej": "Xvej",
        "Åvej": "AXvej",
        "🚧\x7f": "X\x7f",
        "": "",
        None: None,
    },
    fold_name: {" Å \t VEJ ": "å vej", "ΟΔΟΣ": "οδος", " a": " a", None: None},
}


def apply_parser(spark, parser, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return df.select("text", parser(col("text")))


@pytest.mark.parametrize("function", PARSER_CASES)
def test_parser_returns_expected_values(spark, function):
    assert_same_rows(
        apply_parser(spark, function, PARSER_CASES[function]),
        PARSER_CASES[function].items(),
    )


def test_payload_encoding_matches_json_and_round_trips(spark):
    alphabet = [*map(chr, range(130)), "å", " ", "￿", "🚧"]
    rng = random.Random(0)
    lines = [
        *alphabet,
        *("".join(rng.choices(alphabet, k=length)) for length in range(100)),
    ]
    lines += ["x" * 200_000, 'å"\\' * 30_000]

    def encode_and_decode(line):
        return array(encode_payload(line), decode_payload(encode_payload(line)))

    expected = [(line, [json.dumps(line + "\n"), line]) for line in lines]
    assert_same_rows(apply_parser(spark, encode_and_decode, lines), expected)


def test_rejection_reason_is_first_validation_error(spark):
    reasons = {
        make_reading_line(): None,
        make_reading_line("", device_id="x", measured_at="soon") + ",more,fields": None,
        None: "undecodable",
        "": "short",
        ",,,,,,,": "short",
        ",,,,,,,,": "bad_travel_time",
        make_reading_line(avg_speed='"3,5"'): "bad_speed",
        make_reading_line(vehicle_count="3.0"): "bad_count",
    }
    lines = make_df(spark, {"line": "string"}, [(line,) for line in reasons])
    parsed = formats.parse_lines(lines, formats.FULL_READING_FORMAT)
    assert_same_rows(parsed.select("line", "reason"), reasons.items())


def test_scoring_format_requires_only_three_fields(spark):
    lines = make_df(
        spark, {"line": "string"}, [("OK,1,2",), ("OK,3,4,x,y",), ("OK,5",)]
    )
    parsed = formats.filter_valid(
        formats.parse_lines(lines, formats.SCORED_READING_FORMAT)
    )
    assert_same_rows(parsed.drop("line"), [(1.0, 2.0), (3.0, 4.0)])


def test_legacy_keys_are_six_characters_of_raw_payload(spark):
    keys = {"A00001": "A00001", "B0001": "B0001\\", "C000012": "C00001", "": r'\n"'}
    rows = [make_message(make_reading_line(key), msg_key=key) for key in keys]
    messages = make_df(spark, schemas.MESSAGES_SCHEMA, rows)
    parsed = formats.parse_legacy_messages(messages, formats.READING_KEY_FORMAT)
    assert_same_rows(parsed.select("msg_key", "report_id"), keys.items())
