"""Test byte, JSON and query string decoding against plain Python. Corrupt inputs are synthetic."""

import itertools
import json
import re

import pytest
from pyspark.sql.types import StructType

from panewise.plans.page_views import (
    keyed_log_decode,
    query_string_params,
    typed_log_ingest,
)
from panewise.plans.page_views.ingest import WIRE_RECORD_SCHEMA
from panewise.sources.json_records import parse_json_record
from panewise.sources.json_text import JsonObjectParser
from panewise.sources.logs import decode_text_pairs
from panewise.streaming.runs import Run
from tests.comparing import assert_same_rows, records, rows_of

INTEGER_FIELDS = ("view_id", "event_ms", "member_id", "page_id")


def expected_decoded_pair(*pair: bytes | None) -> tuple:
    texts = [None if data is None else data.decode(errors="replace") for data in pair]
    return *texts, any(
        data and text.encode() != data for text, data in zip(texts, pair)
    )


def test_decodes_raw_log_keys_and_values(spark, data_dir):
    expected = [
        expected_decoded_pair(row["msg_key"], row["msg_value"])
        for row in records(data_dir, "wire_log")
    ]
    assert_same_rows(keyed_log_decode(spark, data_dir), expected)


def test_utf8_boundary_sequences_follow_unicode_replacement_rules(frame):
    boundaries = bytes.fromhex(
        "00 41 80 8f 90 9f a0 bd bf c0 c2 e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    sequences = [
        bytes(s) for n in (1, 2, 3, 4) for s in itertools.product(boundaries, repeat=n)
    ]
    pairs_df = frame(
        [(None, data) for data in sequences], "msg_key binary, msg_value binary"
    )
    actual = [tuple(row) for row in decode_text_pairs(pairs_df).collect()]
    mismatches = [
        data
        for data, row in zip(sequences, actual)
        if row != expected_decoded_pair(None, data)
    ]
    assert len(actual) == len(sequences) and mismatches[:5] == []


def expected_parse_result(payload: bytes | None) -> tuple:
    def make_error_row(status):
        return status, *[None] * 5

    if not payload:
        return make_error_row("empty")
    if payload.decode(errors="ignore").encode() != payload:
        return make_error_row("bad_encoding")
    try:
        fields = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return make_error_row("bad_json")
    *numbers, search = map(fields.get, (*INTEGER_FIELDS, "search"))
    if None in numbers[:2]:
        return make_error_row("missing_field")
    is_valid_bigint = [
        n is None or (type(n) is int and -(2**63) <= n < 2**63) for n in numbers
    ]
    if not all(is_valid_bigint) or not isinstance(search, str | None):
        return make_error_row("bad_type")
    return "ok", *numbers, search


def test_records_are_parsed_or_quarantined_with_raw_payload(spark, data_dir):
    payloads = {
        (row["log_partition"], row["log_offset"]): row["msg_value"]
        for row in records(data_dir, "wire_log")
    }
    run = Run.backfill(spark)
    assert_same_rows(
        typed_log_ingest(spark, data_dir, run),
        [
            (*position, *expected_parse_result(payload))
            for position, payload in payloads.items()
        ],
    )
    assert_same_rows(
        run.output("quarantine").read().select("msg_value"),
        [
            (payload,)
            for payload in payloads.values()
            if expected_parse_result(payload)[0] != "ok"
        ],
    )


def test_json_validation_is_strict(frame):
    prefix = '{"view_id":1,"event_ms":2'
    expected_statuses = {
        f" \t{prefix}}}\r\n": "ok",
        f'{prefix},"other":{"9" * 5_000}}}': "ok",
        f'{prefix},"other":1e999}}': "ok",
        f'{prefix},"\\u0070age_id":3}}': "ok",
        f'{prefix},"other":{"[" * 20_000}{"]" * 20_000}}}': "ok",
        f'{prefix},"page_id":{"[" * 20_000}{"]" * 20_000}}}': "bad_type",
        f'{prefix},"other":{"[" * 20_000}1,{"]" * 20_000}}}': "bad_json",
        f"{prefix}}} x": "bad_json",
        f"{prefix}}}\u00a0": "bad_json",
        f'{prefix},"other":NaN}}': "bad_json",
        f'{prefix},"other":01}}': "bad_json",
        f'{prefix},"other":"\t"}}': "bad_json",
        f"{prefix},'other':1}}": "bad_json",
        f'{prefix},"view_id":null,"page_id":"x"}}': "missing_field",
        '{"VIEW_ID":1,"event_ms":2}': "missing_field",
        f'{prefix},"page_id":true}}': "bad_type",
        f'{prefix},"page_id":1e2}}': "bad_type",
        f'{prefix},"page_id":{2**63}}}': "bad_type",
        f'{prefix},"search":[]}}': "bad_type",
    }
    payloads_df = frame([text.encode() for text in expected_statuses], "payload binary")
    record = parse_json_record("payload", StructType.fromDDL(WIRE_RECORD_SCHEMA))
    actual_df = payloads_df.select(payloads_df.payload.cast("string"), record.status)
    assert dict(rows_of(actual_df)) == expected_statuses


def test_iterative_parser_matches_json_loads():
    def try_parse(parse, text: str):
        try:
            return parse(text)
        except ValueError:
            return ValueError

    parser = JsonObjectParser()
    fragments = [*"{}[], 1", '"a"', '"a":']
    texts = [
        "".join(p) for n in range(6) for p in itertools.product(fragments, repeat=n)
    ]
    for text in [
        *texts,
        ' { "a" : [ 1 , { } ] , "b" : null , "a" : [ [ ] , 2 ] } ',
        '{"a":1,}',
    ]:
        assert try_parse(parser._read_with_stack, text) == try_parse(
            json.loads, text
        ), text


def test_parses_nested_fields_and_reports_first_error_path(frame):
    schema = "rows array<struct<id: int NOT NULL, tags: map<string, array<boolean>>>>"
    expected = {
        '{"rows":[null,{"id":1,"tags":{"a":[true,null]}}]}': ("ok", None, [True, None]),
        '{"rows":[{"id":"x"},{},{}]}': ("missing_field", "rows[1].id", None),
        '{"rows":[{"id":1,"tags":{"a":[true,0]}},5]}': (
            "bad_type",
            "rows[0].tags.a[1]",
            None,
        ),
    }
    payloads_df = frame([text.encode() for text in expected], "payload binary")
    record = parse_json_record("payload", StructType.fromDDL(schema))
    actual_df = payloads_df.select(
        record.status, record.fault, record.rows[1].tags["a"]
    )
    assert rows_of(actual_df) == rows_of(expected.values())


def test_rejects_schema_with_unsupported_field_types(spark):
    with pytest.raises(ValueError, match="tags"):
        parse_json_record("payload", StructType.fromDDL("tags array<date>"))


def test_query_parameters_are_split_and_then_decoded_once(spark, data_dir):
    def url_decode(text: str) -> str:
        data = text.replace("+", " ").encode()
        data = re.sub(
            rb"%([0-9a-fA-F]{2})", lambda match: bytes([int(match[1], 16)]), data
        )
        return data.decode(errors="replace")

    expected = []
    for view in records(data_dir, "page_view_log"):
        for index, param in enumerate(re.findall("[^&]+", view["query_string"] or "")):
            name, value, *_ = *map(url_decode, param.split("=", 1)), None
            expected.append((view["view_id"], index, name, value))
    assert_same_rows(query_string_params(spark, data_dir), expected)
