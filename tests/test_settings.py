import json
import tomllib
from datetime import datetime
from functools import reduce
from pathlib import Path

import pytest

from barmill.errors import FormatError, SettingsError
from barmill.plans.settings import REQUIRED_SETTINGS, load_settings, parse_settings
from barmill.schema import BAR_FIELDS, FILE_ROLES, REPORT_NAMES

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "daily_report.toml"


@pytest.fixture
def document():
    return tomllib.loads(EXAMPLE_CONFIG_PATH.read_text())


def test_example_config_defines_standard_report():
    settings = load_settings(EXAMPLE_CONFIG_PATH)
    assert (settings.roles, settings.names) == (FILE_ROLES, REPORT_NAMES)
    assert settings.roles.file_schema() == BAR_FIELDS
    assert settings.spark_settings == {"spark.sql.parquet.compression.codec": "snappy"}
    assert (
        settings.report_location(datetime(2022, 7, 31, 22))
        == "data/reports/report1/daily_report1_20220731_220000.parquet"
    )


def test_json_config_matches_toml(tmp_path, document):
    (tmp_path / "job.json").write_text(json.dumps(document))
    assert load_settings(tmp_path / "job.json") == load_settings(EXAMPLE_CONFIG_PATH)


def test_yaml_config_matches_toml(tmp_path, document):
    (tmp_path / "job.yml").write_text(pytest.importorskip("yaml").safe_dump(document))
    assert load_settings(tmp_path / "job.yml") == load_settings(EXAMPLE_CONFIG_PATH)


@pytest.mark.parametrize("name", REQUIRED_SETTINGS)
def test_error_names_missing_setting(document, name):
    *sections, key = name.split(".")
    del reduce(dict.get, sections, document)[key]
    with pytest.raises(SettingsError, match=f"absent: {name}$"):
        parse_settings(document)


@pytest.mark.parametrize(
    ("section", "key", "value", "error"),
    [
        ("source", "lookback", 3, SettingsError),
        ("source", "lookback_days", -1, SettingsError),
        ("source", "first_date", "20.04.2022", SettingsError),
        ("source", "columns", ["ISIN"], SettingsError),
        ("target", "format", "xlsx", FormatError),
    ],
)
def test_rejects_unknown_or_invalid_setting(document, section, key, value, error):
    document[section][key] = value
    with pytest.raises(error):
        parse_settings(document)
