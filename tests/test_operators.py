"""Test the generic operators against brute-force results, including edge cases and skewed keys."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    levenshtein,
    lit,
    raise_error,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.dates import month_number
from tallyhouse.operators.combine import combine_summaries
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.history import (
    OPEN_END_DATE,
    sessionize_intervals,
    build_scd2_versions,
)
from tallyhouse.operators.joins import (
    filter_by_keys,
    in_key_ranges,
    lookup_join,
    interval_join,
    next_event_join,
)
from tallyhouse.operators.merge import upsert, update_by_key
from tallyhouse.operators.numbering import (
    assign_surrogate_keys,
    add_increasing_ids,
    add_consecutive_ids,
)
from tallyhouse.operators.ranking import latest, top_n_per_key
from tallyhouse.operators.similarity import generate_candidate_pairs, edit_distance_join
from tallyhouse.operators.skew import SALT_COLUMN, HotKeys
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    make_df,
    get_largest_task_share,
    measured,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_upsert_updates_only_when_tracked_column_differs(spark):
    ddl = "id int, tracked string, following string, fixed string"
    target = [
        (1, "a", "old", "old"),
        (2, "a", "old", "old"),
        (3, None, "old", "old"),
        (4, "a", "", ""),
    ]
    source = [
        (1, "b", None, "new"),
        (2, "a", "new", "new"),
        (3, "b", "new", "new"),
        (5, None, "", ""),
    ]
    target = make_df(spark, ddl, target)
    source = make_df(spark, ddl, source)
    merged_df = upsert(
        target,
        source,
        ["id"],
        update=["tracked", "following"],
        when_differs=["tracked"],
    )
    assert rows_of(merged_df) == [
        (1, "b", None, "old", "UPDATED"),
        (2, "a", "old", "old", "UNCHANGED"),
        (3, None, "old", "old", "UNCHANGED"),
        (4, "a", "", "", "KEPT"),
        (5, None, "", "", "INSERTED"),
    ]


def test_upsert_preserves_surrogate_keys_and_assigns_higher_keys_to_new_rows(spark):
    def make_source(start, end):
        return spark.range(start, end).withColumn("value", lit(start))

    target_df = upsert(None, make_source(0, 300), ["id"], surrogate="sk").drop(
        "merge_action"
    )
    before = dict(rows_of(target_df, "id", "sk"))
    after = dict(
        rows_of(
            upsert(target_df, make_source(200, 600), ["id"], surrogate="sk"), "id", "sk"
        )
    )
    assert before.items() <= after.items()
    assert len(set(after.values())) == 600
    assert min(after[key] for key in range(300, 600)) > max(before.values()) > 0


def test_update_by_key_does_not_insert_rows(spark):
    target_df = make_df(spark, "id int, note string", [(1, "a"), (2, "b")])
    updates_df = make_df(spark, "id int, note string", [(2, None), (3, "c")])
    assert rows_of(update_by_key(target_df, updates_df, ["id"], "hit")) == [
        (1, "a", False),
        (2, None, True),
    ]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    keys = [
        rows_of(
            assign_surrogate_keys(
                spark.range(40_000).repartition(num_partitions), ["id"], "sk"
            )
        )
        for num_partitions in (1, 7)
    ]
    assert keys[0] == keys[1]
    assert len({key for _, key in keys[0]}) == 40_000


def test_consecutive_ids_have_no_gaps_across_range_partitions(spark):
    df = spark.range(20_000, numPartitions=5).selectExpr("md5(string(id)) AS text")
    with settings(spark, LARGE_DATA_CONF):
        numbered_rows = rows_of(add_consecutive_ids(df, ["text"], "number", after=10))
    assert [row_id for _, row_id in numbered_rows] == list(range(11, 20_011))


def test_increasing_ids_split_hot_key_across_partitions(spark, hot_rows):
    with settings(spark, LARGE_DATA_CONF):
        numbered_rows = rows_of(
            add_increasing_ids(hot_rows, ["key"], "number").withColumn(
                "task", spark_partition_id()
            )
        )
    assert (
        len({partition_id for key, _, _, partition_id in numbered_rows if key == 0})
        >= 4
    )
    sorted_rows = sorted((row_id, key) for key, _, row_id, _ in numbered_rows)
    assert all(
        0 < prev[0] < curr[0] and prev[1] <= curr[1]
        for prev, curr in pairwise(sorted_rows)
    )


def test_latest_ranks_nulls_lowest_and_keeps_null_keys(spark):
    records = [
        ("x", 1, 9),
        ("x", 2, None),
        ("x", 2, None),
        (None, None, 1),
        (None, 0, 0),
    ]
    df = make_df(spark, "key string, a int, b int", records)
    assert rows_of(latest(df, ["key"], ["a", "b"])) == [(None, 0, 0), ("x", 2, None)]


def test_top_n_limits_each_key_before_shuffle(hot_rows):
    pre_shuffle_plan = get_executed_plan(
        top_n_per_key(hot_rows, ["key"], ["payload"], 3, "rank")
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_join_uses_skew_join_even_against_aggregate(spark, hot_rows, how):
    lookup_df = spark.range(0, 60_000, 2).groupBy(col("id").alias("key")).count()
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        joined_df = lookup_join(hot_rows, lookup_df, ["key"], how)
        assert "skew=true" in get_executed_plan(joined_df)
    assert rows_of(joined_df) == rows_of(hot_rows.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_salted_lookup_join_is_balanced_without_aqe(spark, hot_rows, how):
    skewed_df = hot_rows.withColumn("key", expr("nullif(key, 1)"))
    lookup_df = spark.range(0, 120_000, 4).selectExpr(
        "int(id / 6) AS key", "id AS value"
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": False}):
        joined_df = lookup_join(
            skewed_df, lookup_df, ["key"], how, skewed_like=skewed_df
        )
        assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", how))
        assert get_largest_task_share(joined_df) < 0.2


def test_large_lookup_table_is_salted_regardless_of_size_estimate(spark, hot_rows):
    plan = get_physical_plan(
        lookup_join(
            hot_rows,
            spark.range(5).toDF("key"),
            ["key"],
            skewed_like=hot_rows,
            is_large=True,
        )
    )
    assert SALT_COLUMN in plan and "Broadcast" not in plan


def test_broadcast_lookup_join_skips_hot_key_detection(spark, hot_rows):
    failing_df = hot_rows.withColumn("key", raise_error("made-up failure"))
    assert (
        lookup_join(
            hot_rows,
            spark.range(5).toDF("key"),
            ["key"],
            "inner",
            skewed_like=failing_df,
        ).count()
        == 20_003
    )


def test_hot_key_detection_scans_once_for_multiple_keys(spark, hot_rows):
    ((zero_hash,),) = spark.range(1).select(xxhash64("id")).collect()
    hot_keys = HotKeys(hot_rows, ["key"], ["payload"])
    with measured(spark) as metrics:
        assert (hot_keys.hashes(["key"]), hot_keys.hashes(["payload"])) == (
            [zero_hash],
            [],
        )
    assert metrics["rows_read"] == 60_000


def test_filtering_by_few_keys_does_not_shuffle_large_table(spark, hot_rows):
    keys_df = make_df(spark, "key int", [(1,), (1,), (5,), (-1,), (None,)])
    with settings(spark, LARGE_DATA_CONF), measured(spark) as metrics:
        assert rows_of(filter_by_keys(hot_rows, keys_df, ["key"]), "key") == [
            (1,),
            (5,),
        ]
    assert metrics["bytes_shuffled"] < 2000


@pytest.mark.parametrize(("step", "most"), [(9973, 11), (1000, 100), (7, 100_000)])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_key_ranges_cover_requested_keys_with_few_false_positives(
    spark, kind, step, most
):
    all_keys_df, requested_df = (
        spark.range(0, 100_000, stride).select(col("id").cast(kind))
        for stride in (1, step)
    )
    condition = in_key_ranges(requested_df, "id")
    assert (
        requested_df.filter(~condition).isEmpty()
        and all_keys_df.filter(condition).count() <= most
    )


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)
    base_date = date(2024, 1, 1)
    intervals = [
        (key, base_date + timedelta(start), base_date + timedelta(end))
        for key in "ab"
        for start, end in pairwise(sorted({0, 31, 60, *rng.sample(range(400), 6)}))
    ]
    days = [None, *(base_date + timedelta(offset) for offset in range(-2, 402))]
    rows = [(key, day) for key in ("a", "b", "c", None) for day in days]
    joined_df = interval_join(
        make_df(spark, "key string, day date", rows),
        make_df(spark, "key string, since date, until date", intervals),
        ["key"],
        at="day",
        start="since",
        end="until",
        period=month_number,
    )

    def find_interval_start(key, day):
        return next(
            (
                start
                for interval_key, start, end in intervals
                if interval_key == key and day and start <= day < end
            ),
            None,
        )

    assert joined_df.count() == len(rows)
    assert set(rows_of(joined_df, "key", "day", "since")) == {
        (*row, find_interval_start(*row)) for row in rows
    }


def test_next_event_join_matches_brute_force(spark):
    rng = random.Random(4)
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(seconds=1.25**i / 10) for i in range(60)),
    ]
    records = [
        (row_id, rng.choice(["a", "b", None]), rng.choice(timestamps))
        for row_id in range(260)
    ]
    rows, events = records[:200], records[200:]
    joined_df = next_event_join(
        make_df(spark, "id int, key string, at timestamp_ntz", rows),
        make_df(spark, "event int, key string, time timestamp_ntz", events),
        ["key"],
        at="at",
        event_time="time",
    )

    def find_next_event(key, ts):
        later_events = [
            (event_ts, event_id)
            for event_id, event_key, event_ts in events
            if key and event_key == key and ts and event_ts and event_ts > ts
        ]
        return min(later_events, default=(None, None))

    assert rows_of(joined_df, "id", "time", "event") == [
        (row_id, *find_next_event(key, ts)) for row_id, key, ts in rows
    ]


def test_next_event_join_distributes_burst_across_tasks(spark):
    timestamp_expr = "timestampadd(MILLISECOND, id * 170, timestamp_ntz'2024')"
    burst_df = spark.range(20_000).selectExpr("'job' AS key", f"{timestamp_expr} AS at")
    events_df = make_df(
        spark, "key string, time timestamp_ntz", [("job", "2024-01-01 00:30")]
    )
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": False}
    ), measured(spark) as metrics:
        assert (
            next_event_join(burst_df, events_df, ["key"], at="at", event_time="time")
            .dropna()
            .count()
            == 10_589
        )
    # The largest task has one summary row for each second of the hour.
    assert metrics["most_rows_in_a_task"] <= 3600


def test_scd2_is_null_safe_and_creates_new_version_for_reverted_value(spark):
    states = [
        ("a", f"2024-01-0{day}", value)
        for day, value in enumerate([None, None, 1, 1, None], start=1)
    ]
    assert rows_of(
        build_scd2_versions(
            make_df(spark, "key string, day date, value int", states),
            "key",
            "day",
            ["value"],
        )
    ) == [
        ("a", 1, None, date(2024, 1, 1), date(2024, 1, 2), "N"),
        ("a", 2, 1, date(2024, 1, 3), date(2024, 1, 4), "N"),
        ("a", 3, None, date(2024, 1, 5), OPEN_END_DATE, "Y"),
    ]


def test_session_extends_to_latest_interval_end(spark):
    intervals = [
        ("00:00", "05:00"),
        ("00:10", "00:20"),
        ("05:01", "05:01"),
        ("05:02:00.000001", "06:00"),
    ]
    records = [
        (1, f"2024-01-01 {start}", f"2024-01-01 {end}") for start, end in intervals
    ]
    df = make_df(spark, "key int, a timestamp_ntz, b timestamp_ntz", records)
    sessions_df = sessionize_intervals(
        df, ["key"], start="a", end="b", gap=60, name="episode"
    )
    assert [session_id for _, session_id in rows_of(sessions_df, "a", "episode")] == [
        0,
        0,
        0,
        1,
    ]


def test_combine_summaries_preserves_nulls(spark):
    left_df = make_df(spark, "a int, b int", [(1, None)])
    right_df = make_df(spark, "c string", [("x",)])
    assert rows_of(combine_summaries(left_df, right_df)) == [(1, None, "x")]


@pytest.mark.parametrize(
    "links_per_task", [10_000, 100], ids=["one task", "links of a node in many tasks"]
)
def test_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    nodes = random.Random(5).sample(range(1_000), 700)
    chain = nodes[:300]
    star = nodes[300:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
        (1_000, 1_000),
    ]
    roots = rows_of(
        connected_components(
            make_df(spark, "a int, b int", edges).repartition(3), links_per_task
        )
    )
    assert roots == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_finds_all_matches_in_large_block(spark, max_edits):
    rng = random.Random(6)

    def make_text_df(column):
        words = [
            "".join(rng.choices("aab\U0001f600", k=rng.randrange(12)))
            for _ in range(300)
        ]
        blocks = [0] * 280 + [1] * 20
        return make_df(spark, f"block int, {column} string", zip(blocks, words))

    probes_df = make_text_df("probe")
    entries_df = make_text_df("entry")
    joined_df = edit_distance_join(
        probes_df,
        entries_df,
        ["block"],
        probe_text="probe",
        entry_text="entry",
        max_edits=max_edits,
    )
    all_pairs_df = probes_df.join(entries_df, "block").withColumn(
        "edits", levenshtein("probe", "entry")
    )
    assert rows_of(joined_df) == rows_of(
        all_pairs_df.filter(col("edits") <= max_edits).distinct()
    )


def test_long_common_prefix_yields_few_candidates_and_all_matches(spark):
    def make_names_df(count, column, edit_template="{}"):
        suffix = edit_template.format("left(md5(string(id)), 10)")
        return spark.range(count).selectExpr(
            "0 AS block", f"'lakeside trading store ' || {suffix} AS {column}"
        )

    assert (
        generate_candidate_pairs(
            make_names_df(20_000, "probe", "reverse({})"),
            make_names_df(20_000, "entry"),
            2,
        ).count()
        < 50 * 20_000
    )
    probes_df = make_names_df(600, "probe", "replace({}, 'a', 'xy')")
    entries_df = make_names_df(600, "entry", "replace({}, '1', '')")
    joined_df = edit_distance_join(
        probes_df,
        entries_df,
        ["block"],
        probe_text="probe",
        entry_text="entry",
        max_edits=2,
    )
    all_pairs_df = probes_df.join(entries_df, "block").withColumn(
        "edits", levenshtein("probe", "entry")
    )
    assert rows_of(joined_df) == rows_of(all_pairs_df.filter("edits <= 2"))


def test_large_block_signatures_are_never_broadcast(spark):
    names_df = spark.range(200).selectExpr(
        "id % 2 AS block", "md5(string(id)) AS probe"
    )
    plan = get_physical_plan(
        generate_candidate_pairs(names_df, names_df.toDF("block", "entry"), 2)
    )
    inner_joins = [
        line for line in plan.splitlines() if "Join" in line and "Inner" in line
    ]
    assert (
        "Generate" in plan
        and inner_joins
        and not any("Broadcast" in line for line in inner_joins)
    )
