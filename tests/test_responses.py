"""Compare the response readers against Python's built-in JSON parser."""

import json
import random

from playledger.sources.responses import read_app_details
from tests.compare import collect_rows
from tests.samples import make_details_body, make_dataframe


def expected_state_and_name(body):
    try:
        document = json.loads(body)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "bad_body", None
    entry = document.get("7")
    if (
        isinstance(entry, dict)
        and entry.get("success")
        and isinstance(entry.get("data"), dict)
    ):
        return "ok", entry["data"].get("name")
    return "no_payload", None


def test_truncated_and_fuzzed_bodies_match_python_json_parser(spark):
    # Corrupt a synthetic body by truncating it, appending data and mutating single characters.
    valid_body = make_details_body(
        7, 'Caf\xe9 "\\/\n', ["Indie"], 999, "9 Dec, 2020", extra=[{"a": [1.5]}, {}]
    )
    rng = random.Random(7)
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)]
    suffixes = [
        ',"x":1',
        ',"ends":true} <html>',
        ",{}",
        "]}",
        ',{"seal":null}]}',
        f'],"list":[{{}},{valid_body}',
    ]
    bodies += [valid_body + suffix for suffix in suffixes]
    for _ in range(4000):
        offset = rng.randrange(len(valid_body) + 1)
        char = rng.choice([*"{}[]\",:\\ x0\n'/", ""])
        bodies.append(
            valid_body[:offset] + char + valid_body[offset + rng.randrange(2) :]
        )

    responses_df = make_dataframe(
        spark, "app_details", [(n, 7, 0, 200, body) for n, body in enumerate(bodies)]
    )
    for response_id, state, name in collect_rows(
        read_app_details(responses_df).select("response_id", "state", "name")
    ):
        assert (state, name) == expected_state_and_name(bodies[response_id]), bodies[
            response_id
        ]


def test_parses_fields_after_very_long_string(spark):
    body = json.dumps(
        {"7": {"data": {"about": "x" * 2_000_000, "name": "Last"}, "success": True}}
    )
    row = read_app_details(
        make_dataframe(spark, "app_details", [(1, 7, 0, 200, body)])
    ).first()
    assert (row.state, row.name) == ("ok", "Last")
