"""Tests for Python worker memory usage when landing response bodies."""

from gridpanel.datasets import DEMAND
from gridpanel.sources import landing
from gridpanel.sources.inputs import api_responses
from tests.helpers import make_record, make_response, write_inputs


def test_python_workers_receive_bodies_in_small_batches(
    spark, tmp_path, folder, monkeypatch
):
    def write_with_size_check(target, batches, write=landing._write_bodies):
        for batch in batches:
            assert batch.nbytes < 3 << 20
            yield from write(target, [batch])

    # Pad each body to about 0.5 MB with a synthetic entity name.
    body = [make_record(DEMAND, "AAA", "2024-01-01", 1.0, entity="x" * 500_000)]
    rows = [make_response(n, "demand", body, file_name=f"{n}.json") for n in range(24)]
    responses_df = api_responses(spark, write_inputs(tmp_path, {"api_responses": rows}))
    monkeypatch.setattr(landing, "_write_bodies", write_with_size_check)
    original_conf = spark.conf.getAll
    assert landing.LandingZone(folder).land(responses_df).count() == 24
    assert spark.conf.getAll == original_conf
