"""Synthetic edge-case rows to append to the sample tables in tests."""

from __future__ import annotations

import json
from datetime import timedelta

from gridpanel.datasets import CARBON_INTENSITY, DATASETS, DEMAND, EMISSIONS, GENERATION
from tests.helpers import START, make_record, make_response, make_revision

# Greater than every ID in the sample tables.
FIRST_ID = 10**15
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
SPECIAL_CHARS_NAME = 'Île "Nord", line one\nline two'
BAD_DATES = ("2019-03", "01/03/2019", "2019-02-30", "2019-3-1", "2019-03-01 ", "", None)


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by input table name."""
    rows = {dataset.raw_table: _make_dirty_records(dataset) for dataset in DATASETS}
    for code, years, slope in (
        ("FLAT", range(2016, 2026), 0),
        ("LATE", range(2023, 2026), 1),
    ):
        for step, date in enumerate(
            f"{y}-{m:02d}-01" for y in years for m in range(1, 13)
        ):
            mix = {
                "Wind": 1.0 + slope * step,
                "Gas": 2.0,
                "Net imports": (step // 20 % 3) - 1.0,
            }
            rows[GENERATION.raw_table] += [
                make_record(GENERATION, code, date, mix[s], s) for s in mix
            ]
            rows[EMISSIONS.raw_table].append(
                make_record(EMISSIONS, code, date, 0.8, "Gas")
            )
            rows[DEMAND.raw_table].append(make_record(DEMAND, code, date, 4.0))
            intensity = 300.0 - slope * step**1.5
            rows[CARBON_INTENSITY.raw_table].append(
                make_record(CARBON_INTENSITY, code, date, intensity)
            )
    return rows | {
        "expected_countries": [
            {"entity_code": code} for code in ("ODD", "FLAT", "NODATA")
        ],
        "api_responses": _make_responses(),
        "record_revisions": _make_revisions(),
    }


def _make_dirty_records(dataset) -> list[dict]:
    def make_row(code="ODD", date="2020-01-01", reading=1.5, series="Coal", **fields):
        return make_record(dataset, code, date, reading, series, **fields)

    return [
        make_row(),
        make_row(),
        make_row(reading=2.5),
        make_row(
            code=f"{NO_BREAK_SPACE}odd ",
            entity=" Oddland ",
            series=f"Solar{NO_BREAK_SPACE}",
        ),
        make_row(entity="ODDLAND"),
        make_row(date="2020-02-01", entity=SPECIAL_CHARS_NAME),
        make_row(date="2020-02-15", entity=None),
        make_row(date="2020-03-01", reading=None),
        make_row(date="2020-04-01", reading=0.0),
        make_row(date="2020-05-01", reading=-3.0),
        make_row(date="2020-09-01", series="Tidal"),
        make_row(date="2020-10-01", series=None),
        make_row(date="2020-11-01", series="Net imports"),
        make_row(date="2020-12-01", series="coal"),
        make_row(date="2014-06-01"),
        make_row(code=None),
        make_row(code="  ", entity=" "),
        make_row(code="\tTAB"),
        make_row(is_aggregate_entity=True),
        make_row(is_aggregate_entity=None),
        make_row(date="2021-01-01", is_aggregate_series=None),
        *(
            make_row(code="NONAME", date=f"2020-0{month}-01", entity=None)
            for month in (1, 2)
        ),
        *(make_row(date=date) for date in BAD_DATES),
        {},
    ]


def _make_responses() -> list[dict]:
    file_fields = {
        "file_name": "../_Odd [1]: é.json.gz",
        "requested_codes": ["ODD", "ODD", None, "X"],
    }
    pretty_json = json.dumps(
        {"data": _make_dirty_records(GENERATION), "meta": {"data": 1}}, indent=2
    )
    older_records = _make_dirty_records(GENERATION)[2:9] + [
        make_record(GENERATION, "GONE", "2020-01-01", 1, "Gas")
    ]
    return [
        make_response(
            FIRST_ID, "generation", f"\r\n {pretty_json}\n", hour=5, **file_fields
        ),
        make_response(
            FIRST_ID + 1,
            "generation",
            older_records,
            hour=1,
            run_id="july",
            **file_fields,
        ),
        make_response(
            FIRST_ID + 2, "generation", pretty_json[:-9], hour=9, **file_fields
        ),
        make_response(
            FIRST_ID + 3,
            "demand",
            [make_record(DEMAND, "ODD", None, 7, generation_twh="n/a")],
        ),
        make_response(
            FIRST_ID + 4,
            "demand",
            [make_record(DEMAND, "ODD", None, 8, generation_twh="n/a")],
        ),
        make_response(FIRST_ID + 5, "demand", [{}], hour=3, http_status=503),
        make_response(FIRST_ID + 6, "Demand", [{}]),
    ]


def _make_revisions() -> list[dict]:
    late_arrival = {"received_at": START + timedelta(hours=24, microseconds=1)}
    return [
        make_revision(
            FIRST_ID,
            "demand",
            "odd ",
            "2020-01-01",
            9.0,
            series="Coal",
            share_pct=1.0,
            **late_arrival,
        ),
        make_revision(
            FIRST_ID,
            "demand",
            "odd ",
            "2020-01-01",
            9.0,
            series="Coal",
            share_pct=1.0,
            **late_arrival,
        ),
        make_revision(FIRST_ID + 1, "demand", "ODD", "2020-01-01", 8.0),
        make_revision(
            FIRST_ID + 2, "demand", "ODD", "2020-02-01", None, is_withdrawn=True
        ),
        make_revision(
            FIRST_ID + 3, "generation", "ODD", "2020-01-01", None, series=" Coal"
        ),
        make_revision(FIRST_ID + 4, "generation", "ODD", "2020-01-01", 4.0),
        make_revision(
            FIRST_ID + 5, "emissions", "NEW", "2026-09-01", 4.0, series="Gas"
        ),
        make_revision(
            FIRST_ID + 6,
            "carbon_intensity",
            "FLAT",
            "2025-12-01",
            None,
            9,
            is_withdrawn=True,
        ),
        make_revision(FIRST_ID + 7, "carbon_intensity", "FLAT", "2025-12-01", 5.0, 1),
        make_revision(FIRST_ID + 8, "carbon_intensity", "FLAT", "2025-11-01", None),
        make_revision(
            FIRST_ID + 9,
            "carbon_intensity",
            "\tTAB",
            "2020-01-01",
            None,
            is_withdrawn=True,
        ),
        make_revision(FIRST_ID + 10, "prices", "ODD", "2020-01-01", 1.0),
        make_revision(FIRST_ID + 11, "demand", None, "2020-01", 1.0),
    ]
