"""Tests for the CSV reader. All files are synthetic, and some are intentionally corrupted."""

import gzip
import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from barmill.errors import SettingsError
from barmill.schema import BAR_FIELDS, DELIVERY_FIELDS, IMPORT_FIELDS
from barmill.sources import storage
from barmill.sources.deliveries import (
    infer_schema,
    read_bars,
    scan_deliveries,
    scan_imports,
)
from barmill.sources.file_lines import CsvOptions, read_headers
from barmill.sources.listing import FileSet, build_source_manifest
from barmill.sources.unknown_layouts import scan_unknown_layouts
from tests import plain_csv
from tests.awkward_market import generate_edge_case_files
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    day,
    make_delivery_csv,
    record,
    write_files,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

VALID_DELIVERY = make_delivery_csv(record("A", "2022-05-02", "09:00", 1.5))


@pytest.fixture(
    params=[CsvOptions(), CsvOptions(whole_file_bytes=0)], ids=["whole", "split"]
)
def options(request):
    """Return options that either read each file as one block or split most files into several."""
    return request.param


def reference_rows(files, schema):
    return [
        row for key, text in files.items() for row in plain_csv.scan(key, text, schema)
    ]


def test_malformed_file_parsing_matches_reference(spark, tmp_path, options):
    files = generate_edge_case_files(random.Random(1))
    file_set = FileSet.of_folder(
        spark, write_files(tmp_path / "odd [root] 100%", files)
    )
    assert_same_rows(
        collect_sorted_rows(scan_deliveries(file_set, options=options)),
        reference_rows(files, DELIVERY_FIELDS),
    )
    complete_rows = [
        row for row in reference_rows(files, BAR_FIELDS) if None not in row
    ]
    assert_same_rows(
        collect_sorted_rows(read_bars(file_set, options=options)), complete_rows
    )


def test_random_numeric_string_parsing_matches_reference(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("00159+-..eE", k=rng.randrange(1, 6))) for _ in range(4000)
    ]
    texts += [
        f"{2**63 - 1}.0",
        f"{-(2**63)}",
        f"{2**63}",
        "9.223372036854775807e18",
        "0e999",
    ]
    texts += ["1." + "0" * 30 + "1", "1." + "0" * 30 + "1e1", "1" + "0" * 40 + "e-38"]
    schema = StructType.fromDDL("price double, units bigint")
    files = {
        "numerals.csv": "\n".join(
            ["price,units", *(f"{text},{text}" for text in texts)]
        )
    }
    result = scan_deliveries(
        FileSet.of_folder(spark, write_files(tmp_path, files)), schema
    )
    assert_same_rows(collect_sorted_rows(result), reference_rows(files, schema))


def test_random_quoted_field_splitting_matches_reference(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('""",,a ', k=rng.randrange(1, 12))) for _ in range(4000)
    ]
    schema = StructType.fromDDL("x string, y string, z string")
    files = {"quotes.csv": "\n".join(["x,y,z", *lines])}
    result = scan_deliveries(
        FileSet.of_folder(spark, write_files(tmp_path, files)), schema
    )
    assert_same_rows(collect_sorted_rows(result), reference_rows(files, schema))


def test_small_and_large_files_can_be_read_together(spark, tmp_path):
    files = {"small.csv": VALID_DELIVERY, "large.csv": VALID_DELIVERY + "\n" * 500}
    file_set = FileSet.of_folder(spark, write_files(tmp_path, files))
    options = CsvOptions(whole_file_bytes=400)
    assert collect_sorted_rows(read_bars(file_set, options=options)) == sorted(
        reference_rows(files, BAR_FIELDS)
    )
    assert collect_sorted_rows(read_headers(file_set, options)) == [
        (k, BAR_FIELDS.names) for k in sorted(files)
    ]


def test_reads_unknown_layouts_with_inferred_schema(spark, tmp_path):
    files = {
        "a.csv": "name,n,x.y\nval,1,2",
        "b.csv": "n,at\n3,12:00",
        "blank.csv": "n\nNA",
    }
    file_set = FileSet.of_folder(spark, write_files(tmp_path, files))
    schema = infer_schema(file_set)
    assert schema == StructType.fromDDL(
        "name string, n bigint, `x.y` double, at string"
    )
    assert collect_sorted_rows(scan_deliveries(file_set, schema)) == [
        ("a.csv", "val", 1, 2.0, None),
        ("b.csv", None, 3, None, "12:00"),
    ]
    empty_file_set = FileSet.with_prefixes(spark, str(tmp_path), ["absent"])
    assert scan_deliveries(empty_file_set, infer_schema(empty_file_set)).isEmpty()


def test_applies_csv_dialect_per_directory(spark, tmp_path):
    dialects = {";": "latin-1", "\t": "utf-16", "|": "cp1252", "\\": "UTF-8"}
    options_by_dir, expected = {}, []
    for separator, encoding in dialects.items():
        text = f'ISIN{separator}SecurityDesc\nA{separator}"Söhne{separator} Co"\nB{separator}Ü'
        source_dir = write_files(
            tmp_path / encoding, {f"{encoding}.csv": text.encode(encoding)}
        )
        options_by_dir[source_dir] = CsvOptions(separator, encoding)
        expected += plain_csv.scan(f"{encoding}.csv", text, IMPORT_FIELDS, separator)
    assert_same_rows(collect_sorted_rows(scan_imports(spark, options_by_dir)), expected)


def test_undecodable_files_raise_unless_skipping_is_enabled(spark, tmp_path, options):
    files = {"good.csv": VALID_DELIVERY, "bad.csv": VALID_DELIVERY.encode() + b"\n\xff"}
    file_set = FileSet.of_folder(spark, write_files(tmp_path, files))
    with pytest.raises(PySparkException, match="bad.csv is not valid UTF-8"):
        read_bars(file_set, options=options).collect()
    result = read_bars(file_set, options=replace(options, skip_undecodable=True))
    assert [row.object_key for row in result.collect()] == ["good.csv"]


@pytest.mark.parametrize(
    "wrong", [{"separator": ";;"}, {"separator": ""}, {"encoding": "runes"}]
)
def test_rejects_invalid_csv_options(wrong):
    with pytest.raises(SettingsError):
        CsvOptions(**wrong)


def test_opens_only_files_for_selected_dates(spark, tmp_path):
    files = {
        "2022-05-02/a/b.txt": VALID_DELIVERY,
        "2022-05-02_flat": VALID_DELIVERY,
        "2022-05-03/bad.csv": b"\xff",
    }
    days = [day("2022-05-01"), day("2022-05-02")]
    result = scan_deliveries(FileSet.of_days(spark, write_files(tmp_path, files), days))
    assert [row[0] for row in collect_sorted_rows(result)] == [
        "2022-05-02/a/b.txt",
        "2022-05-02_flat",
    ]


@pytest.mark.parametrize("days", [[], [day("2022-05-09")]])
def test_empty_file_set_returns_empty_df_with_schema(spark, tmp_path, days):
    source_dir = write_files(tmp_path, {"2022-05-02/a.csv": VALID_DELIVERY})
    result = scan_deliveries(FileSet.of_days(spark, source_dir, days))
    assert result.isEmpty()
    assert result.schema.fields[1:] == DELIVERY_FIELDS.fields


def test_manifest_lists_file_under_each_matching_prefix(spark, tmp_path):
    files = {"2022-05/a b+c.csv": "äö", "2022-06": "", "x,[y]/z": "1", "Staging/a": "1"}
    prefixes = ["2022-", "2022-05/a", "x,[y]/", "staging/"]
    assert collect_sorted_rows(
        build_source_manifest(spark, write_files(tmp_path, files), prefixes)
    ) == [
        ("2022-", "2022-05/a b+c.csv", 4),
        ("2022-", "2022-06", 0),
        ("2022-05/a", "2022-05/a b+c.csv", 4),
        ("x,[y]/", "x,[y]/z", 1),
    ]
    assert build_source_manifest(spark, str(tmp_path), [""]).count() == 4
    assert build_source_manifest(spark, str(tmp_path), []).isEmpty()


def test_lists_and_reads_files_with_edge_case_names(spark, tmp_path, options):
    keys = sorted(f"2022-05-02/{name}" for name in EDGE_CASE_FILE_NAMES)
    source_dir = write_files(tmp_path, dict.fromkeys(keys, VALID_DELIVERY))
    assert [
        row[1]
        for row in collect_sorted_rows(
            build_source_manifest(spark, source_dir, ["2022-"])
        )
    ] == keys
    result = scan_deliveries(
        FileSet.of_days(spark, source_dir, [day("2022-05-02")]), options=options
    )
    assert [row[0] for row in collect_sorted_rows(result)] == keys


def test_rejects_compressed_files_in_whole_and_split_reads(spark, tmp_path, options):
    gzipped = gzip.compress("\n".join([VALID_DELIVERY, *map(str, range(999))]).encode())
    file_set = FileSet.of_folder(spark, write_files(tmp_path, {"a.csv.gz": gzipped}))
    with pytest.raises(PySparkException, match="a.csv.gz is not valid UTF-8"):
        read_bars(file_set, options=options).collect()


@pytest.mark.parametrize("written", ["latin-1", "utf-16-le", "utf-16-be", "utf-32-be"])
def test_splits_non_utf8_files_on_line_boundaries(spark, tmp_path, written):
    declared_encoding = written.removesuffix("-le").removesuffix("-be")
    # In UTF-16, the last three characters contain line feed bytes spanning a character boundary.
    name = "Söhne" if written == "latin-1" else "😀\u0100\u0a0a\u0100"
    text = "\r\n".join(
        ["ISIN,SecurityDesc", *(f"{n},{name * (n % 9)}" for n in range(200))]
    )
    content = f"\N{BOM}{text}".encode(written, "ignore")
    file_set = FileSet.of_folder(spark, write_files(tmp_path, {"a.csv": content}))
    result = scan_deliveries(
        file_set,
        IMPORT_FIELDS,
        CsvOptions(",", declared_encoding, whole_file_bytes=101),
    )
    assert_same_rows(
        collect_sorted_rows(result), plain_csv.scan("a.csv", text, IMPORT_FIELDS)
    )


def test_unknown_layout_scan_infers_types_per_file(spark, tmp_path, options):
    padding = "\n" * 300
    padded_csv = f'n;n;at\n1;+2;"12;00"{padding}-3;NA{padding}4;5;x;beyond'
    files = {"a": padded_csv, "b": "n\n1e3", "c": "n\nNA"}
    options_by_dir = {write_files(tmp_path, files): replace(options, separator=";")}
    assert collect_sorted_rows(scan_unknown_layouts(spark, options_by_dir)) == [
        ("a", 1, 1, "n", "bigint", 1, None, None),
        ("a", 1, 2, "n", "double", None, 2.0, None),
        ("a", 1, 3, "at", "string", None, None, "12;00"),
        ("a", 2, 1, "n", "bigint", -3, None, None),
        ("a", 2, 2, "n", "double", None, None, None),
        ("a", 2, 3, "at", "string", None, None, None),
        ("a", 3, 1, "n", "bigint", 4, None, None),
        ("a", 3, 2, "n", "double", None, 5.0, None),
        ("a", 3, 3, "at", "string", None, None, "x"),
        ("b", 1, 1, "n", "double", None, 1000.0, None),
    ]


def test_per_bucket_config_overrides_global_config(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "https://any.example")
    session.conf.set("fs.s3a.bucket.feed.endpoint", "https://feed.example")
    for bucket, host in {"feed": "feed", "other": "any"}.items():
        expected = {"endpoint_override": f"https://{host}.example"}
        assert storage.get_arrow_bucket_options(session, bucket) == expected
