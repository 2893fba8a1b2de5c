"""Tests for strict JSON request parsing. All payloads, including malformed ones, are synthetic."""

import json
import random

from sideline.injuries import REQUEST_SCHEMA
from sideline.sources.json_records import parse_records
from tests.support import assert_rows


def parse_payloads(table, payloads):
    return parse_records(table("payload string", *zip(payloads)), REQUEST_SCHEMA)


def test_rejects_payloads_that_are_not_strict_json_objects(table):
    by_reason = {
        "empty": [None, "", " \n"],
        "not_an_object": ['[{"injury": "Knock"}]', "null", "7", "timed out"],
        "malformed_json": [
            '{"player_age": 2',
            "{'player_age': 2}",
            "{player_age: 2}",
            '{"player_age": 2,}',
            '{"player_age": 02}',
            '{"player_age": NaN}',
            '{"player_age": 2} x',
            '{"player_age": 2},{}',
            '{"player_age": 2}]',
            '{"player_age": 2},0]',
            '{"player_age": 2},{}]',
            '{"player_age": 2}]}',
            '{"player_age": 2},{}], "records": [{}',
            '{"injury": {,}}',
            '{"injury": "Knock\t}',
            '{"player_age": 2 /* years */}',
            '{"other": "tab\there"}',
            '{"injury": "tab\there"}',
            "{\"injury\": 'Knock'}",
            "{\"other\": {'a': 1}}",
            '{"other": "\\x"}',
        ],
    }
    expected = [
        (payload, reason, None, None, None)
        for reason in by_reason
        for payload in by_reason[reason]
    ]
    assert_rows(parse_payloads(table, [row[0] for row in expected]), expected)


def test_mistyped_or_nested_fields_parse_as_null(table):
    cases = {
        "{}": (None, None, None),
        '{"injury": "A\\u00e9", "x": [1], "player_age": 29}': (29.0, None, "Aé"),
        '{"player_age": "about 29.5 years", "player_position": "7"}': (29.5, "7", None),
        '{"player_age": 2.5e1, "player_position": 7, "injury": null}': (
            25.0,
            None,
            None,
        ),
        '{"player_age": [26], "injury": {"name": "Knock"}}': (None, None, None),
        '{"player_age": true, "app": {"injury": "form"}}': (None, None, None),
        '{"player_age": 3, "player_age": 3}': (3.0, None, None),
        '{"player_age": {"a": 1, "a": 2}, "injury": "Knock"}': (None, None, "Knock"),
    }
    assert_rows(
        parse_payloads(table, cases),
        [(payload, None, *values) for payload, values in cases.items()],
    )


def test_fuzzed_payload_validation_matches_python_json_parser(table):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, payloads = random.Random(1), []
    values = [29, "29 years", 'a"\\\n]', None, [], [1, {}], {}, {"injury": "form"}]
    for _ in range(10_000):
        fields = rng.sample(["player_age", "injury", "other"], rng.randint(1, 3))
        text = json.dumps({field: rng.choice(values) for field in fields})
        offset = rng.randrange(len(text) + 1)
        mutation = rng.choice(["", *"\"'\\{}[],:\t 0.e"])
        payloads.append(text[:offset] + mutation + text[offset + rng.randrange(2) :])
    validity_df = parse_payloads(table, payloads).selectExpr(
        "payload", "reject_reason IS NULL"
    )
    assert_rows(
        validity_df, [(payload, is_json_object(payload)) for payload in payloads]
    )
