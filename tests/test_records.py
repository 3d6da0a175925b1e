"""Tests for the records API source. All response bodies, including malformed ones, are synthetic."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from hourwatt.sources import records
from tests.support import hour, create_input_df, to_sorted_tuples


def body(inner):
    return '{"result": {"records": ' + inner + "}}"


def parse_bodies(spark, bodies):
    responses = [
        (response_id, "load", hour(0), 200, text)
        for response_id, text in enumerate(bodies)
    ]
    return records.parse_responses(create_input_df(spark, "api_responses", responses))


def test_fields_preserve_text_and_duplicate_keys_use_last_value(spark):
    text = body(
        r'[{"a": "x", "A": " São ", "a": 12345678901234567890, "n": null}, {}, {"": true, "o": [1]}]'
    )
    assert to_sorted_tuples(
        records.explode_record_fields(parse_bodies(spark, [f" {text}\n"])),
        "position",
        "field",
        "value",
    ) == [
        (0, "A", " São "),
        (0, "a", "12345678901234567890"),
        (0, "n", None),
        (2, "", "true"),
        (2, "o", "[1]"),
    ]


def test_malformed_responses_are_rejected_entirely(spark):
    valid = body('[{"a": 1}]')
    bodies = [
        *(
            None,
            "",
            "null",
            "[]",
            f"[{valid}]",
            "{}",
            '{"result": null}',
            '{"RESULT": {"records": [{"a": 1}]}}',
        ),
        *(
            valid[:-1],
            valid + "x",
            valid + "}",
            valid + "]",
            valid + "]}",
            valid + valid,
            f"{valid},{valid}",
        ),
        *(
            valid + '],"x":[1',
            valid + '],"closed":true} <html>',
            f"{valid},{{}}]}} <html>",
            f'{{}}],"body":[{{}},{valid}',
        ),
        *(valid.replace('"', "'"), valid[:-1] + ', "later": tru}'),
        *map(
            body,
            [
                "null",
                '{"a": 1}',
                '[{"a": 1}, null]',
                '[{"a": 1}, ""]',
                '[{"a": 1}, [2]]',
                '[{"a": NaN}]',
            ],
        ),
    ]
    parsed_df = parse_bodies(spark, bodies)
    assert records.get_rejected_responses(parsed_df).count() == len(bodies)
    fields_df = records.explode_record_fields(parsed_df)
    assert (fields_df.count(), fields_df.columns) == (
        0,
        ["response_id", "dataset", "position", "field", "value"],
    )


def test_requests_are_paginated_and_failures_are_logged(spark):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        if query["resource_id"] == "busy":
            raise HTTPError(request.full_url, 503, "busy", {}, None)
        if query["resource_id"] == "slow":
            raise TimeoutError
        return FakeResponse(
            json.dumps(
                {"result": {"records": [{query["offset"]: query["limit"]}]}}
            ).encode()
        )

    resources = {"storage": "busy", "inflow": "slow", "load": "fine"}
    responses_df = records.request_records(
        spark,
        list(resources),
        25_000,
        "https://service.invalid",
        resources,
        fake_urlopen,
    )
    assert set(to_sorted_tuples(responses_df, "dataset", "http_status")) == {
        ("inflow", None),
        ("load", 200),
        ("storage", 503),
    }
    pages = to_sorted_tuples(
        records.explode_record_fields(records.parse_responses(responses_df)),
        "field",
        "value",
    )
    assert pages == [("0", "10000"), ("10000", "10000"), ("20000", "5000")]
    with pytest.raises(ValueError, match="unknown dataset"):
        records.request_records(spark, ["price"])


def test_merge_is_idempotent_and_keeps_latest_value_regardless_of_order(
    spark, tmp_path
):
    def create_response_df(response_id, fetched_hour, *values):
        readings = [
            {
                "id_subsistema": 1,
                "din_instante": "2024-01-01",
                "val_cargaenergiahomwmed": v,
            }
            for v in values
        ]
        return create_input_df(
            spark,
            "api_responses",
            [
                (
                    response_id,
                    "load",
                    hour(fetched_hour),
                    200,
                    body(json.dumps(readings)),
                )
            ],
        )

    newer_df = create_response_df(1, 9, "1", "1.000,5", "oops")
    older_df = create_response_df(2, 3, "7")
    store = records.RecordStore(spark, str(tmp_path))
    for responses_df in (newer_df, older_df, newer_df):
        store.merge(responses_df)
        assert to_sorted_tuples(store.read(), "value", "response_id") == [(1000.5, 1)]
    assert to_sorted_tuples(
        store.quarantine.read(), "response_id", "position", "reason"
    ) == [(1, 2, "unusable record")]
