import pyarrow as pa
import pyarrow.parquet as pq

from gridpanel.__main__ import main
from gridpanel.llm.__main__ import QUERIES


def test_runs_named_query_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gridpanel.__main__.build_session", lambda master: spark)
    docs = pa.table({"doc_id": [1, 2], "text": ["All rights reserved.", None]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    argv = [
        "license_notices",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(argv, QUERIES) == 0
    assert pq.read_table(tmp_path / "out").sort_by("doc_id")[
        "n_notices"
    ].to_pylist() == [1, 0]
