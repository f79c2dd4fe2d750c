"""Monthly pipeline that loads API responses, then builds, tests, exports and publishes marts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridpanel.datasets import DATASETS, Dataset
from gridpanel.errors import RunIdTaken
from gridpanel.layout import EXPORTS_DIR, LANDING_DIR, WAREHOUSE_DIR
from gridpanel.operators.assertions import Assertion
from gridpanel.operators.labels import get_frequent_values
from gridpanel.operators.rows import union_all
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.csv_export import get_latest_export, export_csv, read_csv
from gridpanel.sources.delivery import Destination, resolve_run_id
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.landing import LandingZone
from gridpanel.sources.run_state import Stage, only_active_run, resume_stages
from gridpanel.sources.tables import Table
from gridpanel.warehouse.build import (
    ASSERTION_RESULTS,
    build,
    validate_models,
    require_passed,
)
from gridpanel.warehouse.models import MARTS
from gridpanel.warehouse.profiles import RAW_REPORTS, validate_raw
from gridpanel.warehouse.rules import EXPECTED_COUNTRIES, WAREHOUSE_RULES
from gridpanel.warehouse.staging import union_raw_tables, stage_all


@dataclass(frozen=True)
class MonthlyJob:
    """A resumable job that runs in ``folder``. Stages exchange data only through storage.

    ``origin`` is an input fingerprint that distinguishes a resumed run from one that reuses a run
    ID with different data. The publish stage is skipped if ``destination`` is None. The
    ``after_marts`` hook runs in the build stage, after the marts are written but before validation.
    """

    responses: DataFrame
    expected: DataFrame
    origin: str
    folder: Location
    destination: Destination | None = None
    settings: Settings = DEFAULTS
    rules: Sequence[Assertion] = WAREHOUSE_RULES
    after_marts: Callable[[], None] | None = None

    def run(self, run_id: str | None = None) -> list[Stage]:
        """Start the run with this ID, or resume it after its last completed stage."""
        run_id = resolve_run_id(run_id)
        stages = {
            "land": self._land,
            "load": self._load,
            "validate": self._validate,
            "build": self._build,
            "export": self._export,
        }
        if self.destination is not None:
            stages["publish"] = lambda: self._publish(run_id)
        with only_active_run(Journal(self.folder / "_lease"), run_id):
            state_dir = self.folder / "_runs" / run_id
            if not (state_dir / "origin.json").exists():
                (state_dir / "origin.json").create_json(self.origin)
            if (state_dir / "origin.json").read_json() != self.origin:
                raise RunIdTaken(f"run {run_id} was started on other data")
            return resume_stages(Journal(state_dir), stages)

    def exported(self, mart: str) -> DataFrame:
        """Read a mart from the latest CSV export in the job's folder."""
        return read_csv(
            get_latest_export(self.folder / EXPORTS_DIR) / mart,
            self._table(mart).read().schema,
        )

    def delivered(self, mart: str) -> DataFrame:
        """Read a mart from the CSV published under the destination's ``latest`` location."""
        return read_csv(
            self.destination.latest / EXPORTS_DIR / mart,
            self._table(mart).read().schema,
        )

    def _land(self) -> int:
        return LandingZone(self.folder / LANDING_DIR).land(self.responses).count()

    def _load(self) -> int:
        return _count_total_rows(
            LandingZone(self.folder / LANDING_DIR)
            .load(self.folder / WAREHOUSE_DIR)
            .values()
        )

    def _validate(self) -> int:
        raw_tables = self._raw_tables()
        expected_df = self._table(EXPECTED_COUNTRIES.table).replace(self.expected)
        records_df = union_raw_tables(raw_tables)
        validate_raw(
            records_df,
            expected_df,
            self.folder / WAREHOUSE_DIR,
            get_frequent_values(records_df, "series"),
        )
        return _count_total_rows(raw_tables.values())

    def _build(self) -> int:
        models = build(
            stage_all(self._raw_tables()), self.folder / WAREHOUSE_DIR, self.settings
        )
        if self.after_marts is not None:
            self.after_marts()
        require_passed(
            validate_models(
                models, self.expected, self.folder / WAREHOUSE_DIR, self.rules
            )
        )
        return _count_total_rows(models[mart] for mart in MARTS)

    def _export(self) -> int:
        export_csv(
            {mart: self._table(mart).read() for mart in MARTS},
            MARTS,
            self.folder / EXPORTS_DIR,
        )
        return _count_total_rows(map(self.exported, MARTS))

    def _publish(self, run_id: str) -> int:
        table_names = [
            *(d.raw_table for d in DATASETS),
            *RAW_REPORTS,
            *MARTS,
            ASSERTION_RESULTS,
        ]
        outputs = {
            f"{WAREHOUSE_DIR}/{name}": self._table(name).parquet_folder()
            for name in table_names
        }
        outputs[LANDING_DIR] = LandingZone(self.folder / LANDING_DIR).files
        outputs[EXPORTS_DIR] = get_latest_export(self.folder / EXPORTS_DIR)
        self.destination.publish(outputs, run_id, self.origin)
        return _count_total_rows(map(self.delivered, MARTS))

    def _table(self, name: str) -> Table:
        return Table(self.folder / WAREHOUSE_DIR / name)

    def _raw_tables(self) -> dict[Dataset, DataFrame]:
        return {dataset: self._table(dataset.raw_table).read() for dataset in DATASETS}


def _count_total_rows(dfs: Iterable[DataFrame]) -> int:
    return union_all(df.select() for df in dfs).count()
