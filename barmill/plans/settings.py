"""Define the report job settings and load them from a TOML, JSON or YAML file."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from barmill.errors import SettingsError
from barmill.functions.dates import as_day
from barmill.schema import FILE_ROLES, REPORT_NAMES, BarRoles, ReportNames
from barmill.sources import storage
from barmill.sources.file_lines import STANDARD_CSV, CsvOptions
from barmill.sources.sinks import validate_format

_ROLES = ("instrument", "date", "time", "price", "low", "high", "volume")
_MEASURES = ("open", "close", "low", "high", "volume", "change")

REQUIRED_SETTINGS = (
    "source.location",
    "source.first_date",
    "source.columns",
    *(f"source.roles.{role}" for role in _ROLES),
    "target.location",
    "target.key_prefix",
    "target.key_time_format",
    "target.format",
    *(f"target.names.{measure}" for measure in _MEASURES),
    "ledger.location",
)

OPTIONAL_SETTINGS = {
    "source.lookback_days": 1,
    "source.separator": ",",
    "source.encoding": "UTF-8",
    "target.names.instrument": None,
    "target.names.date": None,
    "ledger.reopen_late_days": False,
}


@dataclass(frozen=True)
class JobSettings:
    """Configuration shared by all runs of the report job.

    Locations are paths or Hadoop URIs. With ``reopen_late_days``, a day is reprocessed if any of
    its files arrived after its last run. ``spark_settings`` are applied when the CLI creates a
    session, for example to configure per-bucket endpoints.
    """

    source: str
    target: str
    ledger: str
    first_date: date | str
    lookback_days: int = 1
    reopen_late_days: bool = False
    roles: BarRoles = FILE_ROLES
    csv: CsvOptions = STANDARD_CSV
    names: ReportNames = REPORT_NAMES
    key_prefix: str = "report1/daily_report1_"
    key_time_format: str = "%Y%m%d_%H%M%S"
    file_format: str = "parquet"
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        as_day(self.first_date)
        validate_format(self.file_format)
        if not isinstance(self.lookback_days, int) or self.lookback_days < 0:
            raise SettingsError(
                f"The look-back {self.lookback_days!r} is not a number of days"
            )

    def report_location(self, run_time: datetime) -> str:
        """Return the report output location for the run at ``run_time``."""
        timestamp = run_time.strftime(self.key_time_format)
        return storage.join(
            self.target, f"{self.key_prefix}{timestamp}.{self.file_format}"
        )


def load_settings(
    location: str | Path, spark: SparkSession | None = None
) -> JobSettings:
    """Load a settings file, inferring its format from the extension.

    With a Spark session, the file can be on any Hadoop file system. Otherwise it must be local.
    """
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    parse = parsers.get(Path(location).suffix)
    if parse is None:
        raise SettingsError(f"{location} does not end in one of {', '.join(parsers)}")
    try:
        document = parse(_read_text(str(location), spark))
    except (OSError, ValueError, AnalysisException) as error:
        raise SettingsError(
            f"Cannot read the settings in {location}: {error}"
        ) from error
    if not isinstance(document, Mapping):
        raise SettingsError(f"{location} holds no named settings")
    return parse_settings(document)


def parse_settings(document: Mapping[str, Any]) -> JobSettings:
    """Parse and validate a nested settings document, reporting all missing or unknown keys."""
    config = _flatten(document)
    spark_settings = {
        key: str(config.pop(key)) for key in list(config) if key.startswith("spark.")
    }
    if missing := [key for key in REQUIRED_SETTINGS if config.get(key) is None]:
        raise SettingsError(f"Settings are absent: {', '.join(missing)}")
    if unknown := config.keys() - {*REQUIRED_SETTINGS, *OPTIONAL_SETTINGS}:
        raise SettingsError(f"Settings are unknown: {', '.join(sorted(unknown))}")

    values = OPTIONAL_SETTINGS | config
    return JobSettings(
        source=values["source.location"],
        target=values["target.location"],
        ledger=values["ledger.location"],
        first_date=as_day(values["source.first_date"]),
        lookback_days=values["source.lookback_days"],
        reopen_late_days=values["ledger.reopen_late_days"],
        roles=BarRoles(
            tuple(values["source.columns"]), **_get_section(values, "source.roles.")
        ),
        csv=CsvOptions(values["source.separator"], values["source.encoding"]),
        names=ReportNames(**_get_section(values, "target.names.")),
        key_prefix=values["target.key_prefix"],
        key_time_format=values["target.key_time_format"],
        file_format=values["target.format"],
        spark_settings=spark_settings,
    )


def _read_text(location: str, spark: SparkSession | None) -> str:
    if spark is None:
        return Path(location).read_text(encoding="utf-8")
    row = spark.read.text(storage.literal(location), wholetext=True).first()
    return row.value if row else ""


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError("PyYAML is not installed") from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _flatten(document: Mapping[str, Any], prefix: str = "") -> dict[str, Any]:
    flat = {}
    for key, value in document.items():
        name = f"{prefix}{key}"
        flat |= (
            _flatten(value, f"{name}.") if isinstance(value, Mapping) else {name: value}
        )
    return flat


def _get_section(values: Mapping[str, Any], prefix: str) -> dict[str, Any]:
    return {
        key.removeprefix(prefix): values[key]
        for key in values
        if key.startswith(prefix)
    }
