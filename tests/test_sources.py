"""Tests for readers and parsers. All malformed lines, archives and responses are synthetic."""

import json
import math
import zipfile
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, expr, lit, replace

from gridgauge import schemas
from gridgauge.functions.times import parse_iso
from gridgauge.functions.windows import parse_window_range
from gridgauge.sources.history_csv import parse_history_files, read_history_folder
from gridgauge.sources.responses import flatten_responses
from tests.helpers import assert_same_rows, collect_rows, second

NOON = "2024-01-01 12:00:00"


def make_string_df(spark, texts, col_name):
    return spark.createDataFrame([(text,) for text in texts], f"{col_name} string")


def test_parse_iso_applies_utc_offsets_and_truncates_fractional_seconds(spark):
    expected = {
        "2024-01-01T00:00:05Z": second(5),
        "2024-01-01 00:00:05.999": second(5),
        "2024-01-01T02:30:00+02:30": second(0),
        "2023-12-31T01:00:00.5-23:00": second(0),
        **dict.fromkeys(
            ["2024-01-01T25:00:00Z", "2024-01-01T00:00:00+24:00", "2024-01-01"]
        ),
        **dict.fromkeys([" 2024-01-01T00:00:00", "2024-01-01t00:00:00z", "", None]),
    }
    parsed_df = make_string_df(spark, expected, "text").withColumn(
        "time", parse_iso(col("text"))
    )
    assert dict(collect_rows(parsed_df)) == expected


def test_parse_window_range_accepts_only_valid_file_names(spark):
    valid = "metricas_20240101T000000Z_20240101T000500Z.csv"
    invalid = [
        f"{valid}\n",
        f"old/{valid}",
        valid.upper(),
        valid.replace("0500", "0000"),
        "",
        "metricas_",
    ]
    invalid += [valid.replace("0101T0005", "0230T0005"), valid.replace(".", "_")]
    ranges_df = make_string_df(spark, [valid, *invalid], "name").select(
        "name", parse_window_range("name")
    )
    assert collect_rows(ranges_df.dropna()) == [(valid, second(0), second(300))]


def test_history_files_parse_identically_from_folder_and_table(spark, tmp_path):
    noon = second(43_200)
    lines = {
        f'{NOON}.9,"a,""b""",cpu,-1.5e2,%,extra\r': (noon, 'a,"b"', "cpu", -150.0, "%"),
        "\r": None,
        f'{NOON}, a ,"",+Inf': (noon, " a ", None, math.inf, None),
        "2024-02-30 00:00:00,#a,\\N,NaN,": (None, "#a", "\\N", math.nan, None),
        f" {NOON},a,m,Infinity,u": (None, "a", "m", None, "u"),
        f"{NOON},a,m,1d,u": (noon, "a", "m", None, "u"),
        " ": (None,) * 5,
        f"{NOON},a\uffffb,m,1,u" + "," * 30_000: (noon, "a\uffffb", "m", 1.0, "u"),
        f'"{NOON}","a\uffff",m,"2",""'
        + ',"x"' * 30_000: (noon, "a\uffff", "m", 2.0, None),
        f'{NOON},"' + '""x' * 30_000 + '"': (noon, '"x' * 30_000, None, None, None),
    }
    text = "\n".join(lines) + "\n"
    files = dict.fromkeys(["a b+%.csv", "b.CSV", "c.csv.bak", "old/d.csv"], text) | {
        "e.csv": ""
    }
    (tmp_path / "old").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())

    expected = [
        ("a b+%.csv", n, *row) for n, row in enumerate(lines.values(), 1) if row
    ]
    table_df = parse_history_files(spark.createDataFrame(files.items(), schemas.FILES))
    assert_same_rows(collect_rows(table_df.drop("line_text")), expected)
    folder_df = read_history_folder(spark, str(tmp_path)).orderBy("line_id")
    actual = collect_rows(folder_df.drop("line_id", "line_text"))
    numbered_rows = [
        (row[0], expected_row[1], *row[1:])
        for row, expected_row in zip(actual, expected, strict=True)
    ]
    assert_same_rows(numbered_rows, expected)


def test_reading_history_raises_until_csv_file_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_history_folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        parse_history_files(spark.createDataFrame([("old/a.csv", "x")], schemas.FILES))
    for count, name in enumerate(["a.csv", "b.csv"], 1):
        (tmp_path / name).write_text(f"{NOON},a,cpu_usage,1,percent\n")
        assert read_history_folder(spark, str(tmp_path)).count() == count


def test_responses_without_pairs_are_classified(spark):
    valid = '{"status":"success","data":{"result":[]}}'
    outcomes = {
        "unreadable": [None, "", "null", "7", "<html>", valid[:-1], f"[{valid}]"],
        "failed": [
            "{}",
            '{"status":"error"}',
            valid.replace("su", "Su"),
            valid.replace("[]", "{}"),
        ],
        "empty": [
            valid,
            f" {valid}\n",
            valid.replace("[]", '[{"metric":{}},{"values":[]},null,3]'),
        ],
    }
    outcomes["unreadable"] += [
        valid + suffix for suffix in (" x", "}", "]}", valid, f",{valid}")
    ]
    outcomes["unreadable"] += [
        valid + suffix for suffix in ('],"x":[1', '],"complete":true}', "]")
    ]
    malformed = ("NaN", "01", '"\\q"', "[1,]")
    outcomes["unreadable"] += [valid[:-1] + f',"x":{value}}}' for value in malformed]
    outcomes["unreadable"].append(valid.replace('"', "'"))
    outcomes["empty"].append(valid.replace("{", '{"x":1,"x":2,', 1))
    expected = [
        (text, outcome) for outcome, texts in outcomes.items() for text in texts
    ]
    responses_df = make_string_df(spark, [text for text, _ in expected], "text")
    flat_df = flatten_responses(responses_df.withColumn("response_text", col("text")))
    assert_same_rows(
        collect_rows(flat_df),
        [(*row, None, None, None, None, None) for row in expected],
    )


@pytest.mark.parametrize(
    "extra",
    [
        "",
        '"x":1,"x":2,',
        '"x":"LONG",',
        f'"x":{"[" * 3_000}{"9" * 3_000}{"]" * 3_000},',
    ],
    ids=["plain", "repeated", "long", "deep"],
)
def test_parses_valid_pairs_despite_malformed_elements_duplicate_keys_or_large_payloads(
    spark, extra
):
    series = '{"metric":[{"values":0}],"values":[[1,"1"],7,[2,"2"],{"a":[]},[3,"3"]]}'
    text = f'{{{extra}"status":"success","data":{{"result":[9,{series}]}}}}'
    padded_text = replace(
        lit(text), lit("LONG"), expr("repeat('y', 21000000 + int(id))")
    )
    flat_df = flatten_responses(
        spark.range(1).select(padded_text.alias("response_text"))
    ).dropna()
    assert collect_rows(flat_df, "series_no", "pair_no", "valor") == [
        (2, 1, 1.0),
        (2, 3, 2.0),
        (2, 5, 3.0),
    ]


def test_flatten_responses_preserves_pair_positions(spark):
    epoch = int(second(0).timestamp())
    result = [
        {
            "metric": {"svc": "ò "},
            "values": [[epoch, "1.5"], [epoch + 1.9, "+Inf"], [epoch, "1.5"]],
        },
        {"metric": {"svc": "silent"}},
        {"metric": "broken", "values": [["soon", "-Inf"], [1e30, "many"], [0, None]]},
        {"metric": {"svc": ""}, "values": [[epoch, "NaN"]]},
    ]
    text = json.dumps({"status": "success", "extra": [1], "data": {"result": result}})
    assert_same_rows(
        collect_rows(
            flatten_responses(
                make_string_df(spark, [text], "response_text"), label="svc"
            )
        ),
        [
            ("ok", 1, 1, second(0), "ò ", 1.5),
            ("ok", 1, 2, second(1), "ò ", math.inf),
            ("ok", 1, 3, second(0), "ò ", 1.5),
            ("ok", 3, 1, None, "desconocido", -math.inf),
            ("ok", 3, 2, None, "desconocido", None),
            ("ok", 3, 3, datetime(1970, 1, 1, tzinfo=UTC), "desconocido", None),
            ("ok", 4, 1, second(0), "", math.nan),
        ],
    )


def test_pairs_are_parsed_per_series_and_unaffected_by_malformed_pairs(spark):
    pairs = (
        '[1,"1"],[2.5,2e0,"more"],["3"],[],null,[[4],{"v":4}],[5,null],[6,"\\u0036"]'
    )
    # Synthetic input: every suffix except the first violates the series schema.
    suffixes = ["", ",7", ',""', ',{"a":[]}', ",true", ',"text"']
    series = ",".join(
        f'{{"misshapen":"no","metric":{{"svc":"a"}},"values":[{pairs}{suffix}]}}'
        for suffix in suffixes
    )
    text = f'{{"status":"success","data":{{"result":[{series}]}}}}'
    flat_df = flatten_responses(
        make_string_df(spark, [text], "response_text"), label="svc"
    )
    plan = flat_df._jdf.queryExecution().optimizedPlan().toString()
    per_pair_plan, _ = plan.split("Generate posexplode", 1)
    assert "from_json" not in per_pair_plan

    points = [(1, 1.0), (2, 2.0), (3, None), *[(None, None)] * 3, (5, None), (6, 6.0)]
    expected = [
        (series_no, pair_no, "a", *point)
        for series_no, suffix in enumerate(suffixes, 1)
        for pair_no, point in enumerate(
            [*points, (None, None)] if suffix else points, 1
        )
    ]
    actual_df = flat_df.selectExpr(
        "series_no", "pair_no", "contenedor", "unix_seconds(instante)", "valor"
    )
    assert_same_rows(collect_rows(actual_df), expected)
