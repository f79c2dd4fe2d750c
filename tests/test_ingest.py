"""Tests for auditing, landing and loading API responses. The malformed bodies are synthetic."""

import hashlib
import json

import pytest

from gridpanel.datasets import DEMAND
from gridpanel.plans import ingest
from gridpanel.sources import envelopes
from gridpanel.sources.inputs import API_RESPONSES_SCHEMA
from gridpanel.sources.landing import LandingZone
from gridpanel.sources.tables import Table
from tests.helpers import (
    bag,
    make_valid_inputs,
    local_path,
    make_record,
    make_response,
    read_visible_files,
    write_inputs,
)

VALID_BODY = '{"data": [{"entity_code": "A"}, {}]}'
BODIES_BY_STATUS = {
    "usable": [
        VALID_BODY,
        f"\r\n\t {VALID_BODY} \n",
        '{"seal": "x", "unreadable": 1, "bodies": 2, "data": [{}, {"x": [null]}]}',
    ],
    "missing": [None],
    "empty": [""],
    "no_records": [
        "{}",
        '{"data": null}',
        '{"data": []}',
        '{"Data": [{}]}',
        '{"a": {"data": [{}]}}',
    ],
    "malformed": [
        *(" ", "null", "3", '"text"', "<html></html>", f"[{VALID_BODY}]"),
        *(
            VALID_BODY[:-1],
            VALID_BODY[:-5],
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY + " x",
            VALID_BODY + "]}",
            VALID_BODY + "}",
        ),
        *(
            '{"data": {}}',
            '{"data": ""}',
            '{"data": "[]"}',
            '{"data": 1}',
            '{"data": [{}, null]}',
        ),
        *(
            '{"data": [{}, 1]}',
            '{"data": [""]}',
            '{"data": [[]]}',
            '{"data": [{},]}',
            "{'data': [{}]}",
        ),
        *(
            "{data: [{}]}",
            '{"data": [{"x": NaN}]}',
            '{"data": [{"x": 01}]}',
            '{"data": [{"x": "\n"}]}',
        ),
    ],
}


def make_responses_df(spark, *responses):
    return spark.createDataFrame(responses, API_RESPONSES_SCHEMA)


def test_audit_classifies_response_bodies(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    responses_df = make_responses_df(
        spark, *(make_response(n, "demand", body) for n, body in enumerate(expected))
    )
    audited = envelopes.audit_responses(responses_df).collect()
    assert {row.payload: row.status for row in audited} == expected
    assert all(row.record_count == 2 * (row.status == "usable") for row in audited)


def test_dataset_and_http_status_checks_take_precedence_over_body_checks(spark):
    responses_df = make_responses_df(
        spark,
        make_response(1, "prices", VALID_BODY, http_status=500),
        make_response(2, "demand", VALID_BODY, http_status=None),
        make_response(3, "demand", "é", http_status=201),
    )
    audited_df = envelopes.audit_responses(responses_df).select(
        "status", "byte_count", "record_count"
    )
    assert bag(audited_df) == bag(
        [("unknown_dataset", 36, 0), ("http_error", 36, 0), ("http_error", 2, 0)]
    )


def test_only_newer_usable_response_overwrites_file(spark, folder):
    landing = LandingZone(folder)
    newer_body = ' {"data":\r\n[{"entity": "é"}]}\n\n'
    landing.land(
        make_responses_df(
            spark,
            make_response(1, "demand", VALID_BODY, hour=1),
            make_response(2, "emissions", VALID_BODY),
        )
    )
    landing.land(
        make_responses_df(spark, make_response(3, "demand", newer_body, hour=5))
    )
    late_df = make_responses_df(
        spark,
        make_response(4, "demand", VALID_BODY, hour=2),
        make_response(5, "demand", "{", hour=9),
    )
    for _ in range(2):
        manifest = landing.land(late_df)
        assert read_visible_files(landing.files) == {
            "demand/all.json": newer_body.encode(),
            "emissions/all.json": VALID_BODY.encode(),
        }
        digests = [
            (n, hashlib.sha256(body.encode()).hexdigest())
            for n, body in ((2, VALID_BODY), (3, newer_body))
        ]
        assert bag(manifest.select("response_id", "sha256")) == bag(digests)
        assert bag(landing.rejected.read().select("response_id", "status")) == {
            (5, "malformed"): 1
        }


def test_file_names_cannot_cause_path_traversal_or_hidden_files(spark, folder):
    names = [
        "../../up.json",
        "/root.json",
        "_hidden.json",
        "a.json",
        "A.json",
        "a.json.gz",
        "",
        "x" * 400,
    ]
    landing = LandingZone(folder)
    landing.land(
        make_responses_df(
            spark,
            *(
                make_response(n, "demand", VALID_BODY, file_name=f)
                for n, f in enumerate(names)
            ),
        )
    )
    assert [path.count("/") for path in read_visible_files(landing.files)] == [1] * len(
        names
    )
    assert landing.records()[DEMAND].count() == 2 * len(names)


def test_unlisted_file_blocks_load_and_verification_reports_all_integrity_errors(
    spark, tmp_path, folder, caplog
):
    data_dir = write_inputs(tmp_path, make_valid_inputs())
    files_dir = local_path(folder / "landing/files")
    assert ingest.load_raw_tables(spark, data_dir, folder.uri).count() == 4
    (files_dir / "demand/copy.json").write_bytes(
        (files_dir / "demand/all.json").read_bytes()
    )
    assert ingest.load_raw_tables(spark, data_dir, folder.uri).isEmpty()
    assert "a file of demand is unlisted" in caplog.text

    (files_dir / "emissions/all.json").write_text("")
    same_size_body = (
        (files_dir / "generation/all.json").read_text().replace("Wind", "Coal")
    )
    (files_dir / "generation/all.json").write_text(same_size_body)
    report_df = ingest.verify_landing(spark, data_dir, folder.uri)
    assert set(report_df.select("dataset", "file_name", "state").collect()) == {
        ("generation", "all.json", "altered"),
        ("demand", "all.json", "intact"),
        ("demand", "copy.json", "unlisted"),
        ("emissions", "all.json", "missing"),
        ("carbon_intensity", "all.json", "intact"),
    }
