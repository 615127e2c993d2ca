"""Test operators on handcrafted rows with non-default arguments."""

import random
from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import pytest
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.functions.times import instant
from gaugeline.functions.values import literal, number
from gaugeline.operators import (
    cleaning,
    clocks,
    columns,
    correlations,
    lookups,
    orders,
    rules,
    timeseries,
)
from gaugeline.operators.ordering import sort_into_range_partitions, with_row_numbers
from gaugeline.operators.sequences import OrderedWindow
from gaugeline.operators.skew import LookupTable, find_hot_keys
from gaugeline.plans.shop_floor import csv_folder_inspection
from gaugeline.session import session_settings
from gaugeline.sources.tables import create_literal_table
from tests.support import (
    INF,
    NAN,
    query_duckdb,
    assert_rows,
    at,
    physical_plan,
    collect_rows,
)


def max_rows_per_task(df) -> int:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts())


def test_sql_literals_round_trip(spark, unusual_session):
    strings = ["it's", "a\\b\\", "\\%_", "${spark.master}", "two\nlines", "😀"]
    numbers = [0.1 + 0.2, 5e-324, -INF, NAN]
    timestamps = [
        date(2025, 3, 1),
        at(1e-6),
        datetime(2025, 3, 1, 1, tzinfo=timezone(timedelta(hours=1))),
    ]
    literals_df = spark.range(1).selectExpr(
        *map(literal, strings), *map(number, numbers), *map(instant, timestamps)
    )
    assert_rows(
        literals_df.toDF(*"abcdefghijklm"),
        [(*strings, *numbers, at(0), at(1e-6), at(0))],
        tolerance=0,
    )


def test_dotted_column_name_is_not_treated_as_nested_field(spark):
    df = create_literal_table(
        spark,
        [(None, "a", (7,))],
        "`data.quantity` int, `data.type` string, data struct<type: int>",
    )
    assert_rows(columns.select_columns(df, [], r"data\..*"), [(None, "a")])
    assert_rows(columns.select_nested(df, ["data.type"]), [(7,)])
    assert_rows(cleaning.fill_missing(df, 1, ["data.quantity"]), [(1, "a", (7,))])
    renamed_df = columns.rename_and_drop(
        df, {"data.type": "type", "absent": "x"}, ["data", "also absent"]
    )
    assert renamed_df.columns == ["data.quantity", "type"]


def test_column_regex_matches_full_names_without_duplicates(spark):
    df = create_literal_table(spark, [], schemas.TELEMETRY)
    assert columns.select_columns(df, ["vibration"], "v.*|ro").columns == [
        "vibration",
        "volt",
    ]


def test_threshold_flags_handle_boundary_and_missing_values(spark):
    df = create_literal_table(
        spark,
        [(value,) for value in (None, NAN, -1, 0, 22, 24, 30, 30.5)],
        "volt double",
    )
    flagged_df = cleaning.flag_above(
        cleaning.flag_range(cleaning.drop_negative(df, "volt"), "volt", 22, 24),
        "volt",
        30,
    )
    assert_rows(
        flagged_df,
        [
            (None, None, 0),
            (NAN, False, 1),
            (0.0, False, 0),
            (22.0, True, 0),
            (24.0, True, 0),
            (30.0, False, 0),
            (30.5, False, 1),
        ],
    )


def test_age_is_relative_to_current_time_by_default(spark):
    df = spark.range(1).selectExpr("current_timestamp() - INTERVAL 48 HOURS AS time")
    ages_df = clocks.with_calendar_age(clocks.with_elapsed_time(df, "time"), "time")
    assert_rows(ages_df.select("diff_in_minutes", "age_days"), [(2880, 2)])


def test_constant_sensor_has_null_correlation_across_partitions(spark):
    readings_df = spark.range(0, 333, numPartitions=7).selectExpr(
        "'m' AS machine_id",
        "0.1D AS volt",
        "1e9 + id AS rotate",
        "if(id % 3 = 0, NULL, 5e8 - 2 * id) AS pressure",
    )
    correlations_df = correlations.compute_pair_correlations(
        readings_df, [("volt", "rotate"), ("rotate", "pressure")]
    )
    assert_rows(
        correlations_df,
        [("m", "volt_rotate", 333, None), ("m", "rotate_pressure", 222, -1.0)],
    )


def test_aged_quantities(spark):
    quantities = {0: 1, 100: 2, 7200: 4, 7300: 8}
    rows = [
        (f"e{second}", "o", at(second), quantity)
        for second, quantity in quantities.items()
    ]
    events_df = create_literal_table(
        spark,
        rows,
        "record_id string, of_id string, date_start timestamp, data_quantity int",
    )
    sums_df = orders.compute_aged_quantities(events_df).select(
        "data_quantity", "aged_sum"
    )
    assert_rows(sums_df, [(1, None), (2, 0.0), (4, 1.0), (8, 3.0)])
    assert_rows(
        orders.aggregate_order_histories(events_df, min_age=100).select(
            "aged_entries", "aged_sum"
        ),
        [(3, 7.0)],
    )


def test_rolling_window_excludes_lower_bound_and_keeps_precision_after_spike(spark):
    volts = {-1: 1e18, 0: 1.0, 8: 2.0, 9: 3.0, 10: 4.0}
    rows = [
        (str(at(second)), "m", volt, None, None, None) for second, volt in volts.items()
    ]
    rolling_df = timeseries.compute_rolling_statistics(
        create_literal_table(spark, rows, schemas.TELEMETRY), "volt", 10
    )
    assert sorted(collect_rows(rolling_df))[2:] == [
        ("m", at(8), 3, 1e18 / 3, 1e18),
        ("m", at(9), 3, 2, 3),
        ("m", at(10), 3, 3, 4),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "20250301060000",
        "2025030106to2025030118",
        "20250301060000to20250301180000\n",
        "20250230060000to20250301180000",
        "20250302060000to20250301180000",
    ],
)
def test_rejects_malformed_time_ranges(text):
    with pytest.raises(ValueError):
        lookups.Span.parse(text)


def test_page_size_and_base_url_are_configurable(spark):
    documents_df = create_literal_table(
        spark,
        [("c", "x"), ("b", None), ("a", "a b/ü")],
        "doc_id string, public_id string",
    )
    page_df = lookups.get_first_page(documents_df, 2, "https://plant.example/")
    assert collect_rows(page_df) == [
        (1, "a b/ü", "https://plant.example/a b/ü"),
        (2, None, None),
    ]


def test_counts_hits_for_large_rule_set(spark):
    rule_set = [
        rules.Rule(f"above {n}", "t", "x", rules.Band(low=n)) for n in range(1001)
    ]
    rule_set.append(rules.Rule("unread", "t", "empty", rules.Band()))
    readings_df = spark.range(2000).selectExpr(
        "id % 1000 AS x", "double('NaN') AS empty"
    )
    assert_rows(
        rules.count_rule_hits(
            {"t": readings_df}, create_literal_table(spark, rule_set, rules.RULE_SCHEMA)
        ),
        [
            *((f"above {n}", "x", 2000, max(2 * (999 - n), 0)) for n in range(1001)),
            ("unread", "empty", 0, 0),
        ],
    )


def test_hot_key_order_histories_are_complete_across_slices_and_chunks(
    spark, large_scale_paths
):
    event_columns = [
        "'hot' AS of_id",
        "string(id) AS record_id",
        "timestamp_seconds(id * 10) AS date_start",
    ]
    events_df = (
        spark.range(1000)
        .selectExpr(*event_columns, "int(id) AS data_quantity")
        .repartition(4)
    )
    histories_df = orders.build_cumulative_histories(events_df).select(
        "position", "quantities"
    )
    assert_rows(
        histories_df, [(position, list(range(position))) for position in range(1, 1001)]
    )
    assert_rows(
        orders.aggregate_order_histories(events_df),
        [("hot", [(n, 10 * n) for n in range(1000)], 280, 279 * 140.0)],
    )


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="different names"):
        rules.count_rule_hits(
            {}, create_literal_table(spark, rules.PLANT_RULES * 2, rules.RULE_SCHEMA)
        )


def test_only_keys_exceeding_partition_size_are_hot(spark, large_scale_paths):
    key_expr = "CASE WHEN id < 300 THEN NULL WHEN id < 500 THEN 'large' WHEN id < 600 THEN 'fair' ELSE string(id) END"
    df = spark.range(1000).selectExpr(f"{key_expr} AS key", "id % 20 AS even")
    assert_rows(find_hot_keys(df, ["key"]), [(None,), ("large",)])
    assert find_hot_keys(df, ["even"]) is None
    assert find_hot_keys(df.filter("false"), ["key"]) is None


@pytest.mark.parametrize("seed", range(3))
def test_ordered_window_with_hot_keys_matches_python_reference(
    spark, large_scale_paths, seed
):
    rng = random.Random(seed)
    keys = [
        rng.choice(["hot", "hot", None, str(rng.randrange(30))]) for _ in range(600)
    ]
    rows = [
        (key, position, rng.choice([None] * 40 + [position % 7]))
        for position, key in enumerate(keys)
    ]
    rows += [rows[0]] * 300
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        seen, previous = [], None
        for row in group:
            expected.append(
                (
                    *row,
                    previous,
                    *((sum(seen), max(seen), seen[-1]) if seen else (None,) * 3),
                )
            )
            previous = (row[1],)
            seen += [] if row[2] is None else [row[2]]
    rng.shuffle(rows)
    window = (
        OrderedWindow.of(
            create_literal_table(spark, rows, "key string, place int, value int"),
            ["key"],
            ["place"],
        )
        .previous("before", "place")
        .sum_before(total="value")
        .max_before(peak="value")
        .last_before(latest="value")
    )
    assert_rows(window.rows(), expected)


def test_hot_key_with_identical_rows_is_split_across_tasks(spark, large_scale_paths):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS place"
    )
    assert (
        max_rows_per_task(
            OrderedWindow.of(df, ["key"], ["place"]).sum_before(earlier="1").rows()
        )
        < 4000
    )


def test_duplicate_rows_are_sorted_across_tasks_and_numbered_without_gaps(
    spark, uncoalesced
):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 500, id) AS value"
    )
    assert max_rows_per_task(sort_into_range_partitions(df, ["value"])) < 7000
    assert sorted(collect_rows(with_row_numbers(df, ["value"]))) == [
        (position, value)
        for position, (value,) in enumerate(sorted(collect_rows(df)), start=1)
    ]


def test_large_lookup_broadcasts_only_hot_keys(spark, large_scale_paths):
    df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LookupTable(
            spark.range(20_000).selectExpr("id AS key", "-id AS fact"), "key"
        ).join_to(df, "left")
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert max_rows_per_task(joined_df) < 4000
        assert_rows(
            joined_df,
            [(key, -key if key < 20_000 else None) for (key,) in collect_rows(df)],
        )


def test_csv_export_profile_matches_source_tables(spark, any_dir):
    type_names = {
        "int": "integer",
        "bigint": "integer",
        "double": "number",
        "string": "text",
    }
    expected = []
    for source, export_schema in {
        "shop_floor": schemas.SHOP_FLOOR_EXPORT,
        "process_sensors": schemas.PROCESS_SENSORS,
    }.items():
        fields = zip(
            StructType.fromDDL(export_schema).names,
            StructType.fromDDL(schemas.TABLES[source]),
        )
        for position, (name, field) in enumerate(fields, start=1):
            type_name = type_names.get(
                field.dataType.simpleString(), field.dataType.simpleString()
            )
            value = f"nullif({field.name}, '')" if type_name == "text" else field.name
            numeric = (
                f"{value if type_name in ('integer', 'number') else 'NULL'}::DOUBLE"
            )
            finite = f"CASE WHEN isfinite({numeric}) THEN {numeric} END"
            aggregates = f"count(*), count(*) - count({value}), count(DISTINCT {value}), min({finite}), max({finite})"
            [row] = collect_rows(
                query_duckdb(any_dir, f"SELECT {aggregates} FROM {source}")
            )
            expected.append(
                (source, position, name, type_name if row[2] else "text", *row)
            )
    assert_rows(csv_folder_inspection(spark, any_dir), expected)
