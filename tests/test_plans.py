"""Physical-plan checks: pushdown, pruning, broadcast lookups and no Python in the hot path."""

import contextlib
import io

from clickloom.operators.intake import collector_intake
from clickloom.plans import batch, streams
from clickloom.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_pushes_filter_and_prunes_columns(spark, sf_small):
    plan = _plan(batch.product_counts_1m(spark, sf_small))
    assert "PushedFilters: [IsNotNull(client_timestamp)]" in plan
    assert "ReadSchema: struct<event_type:string,client_timestamp:bigint,user_agent:string,payload:map<string,string>>" in plan
    assert "EvalPython" not in plan


def test_range_lookup_is_a_broadcast_hash_join(spark, sf_small):
    plan = _plan(batch.geoip_range_join(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_replay_prunes_date_partitions(spark, sf_small):
    plan = _plan(streams.replay_archive(spark, sf_small))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_no_python_outside_the_session_tracker(spark, sf_small):
    for name in ("deduplicated_sessions", "session_features", "serve_live_session_features", "category_funnel",
                 "trending_products_by_minute", "latency_percentiles", "deduplicate_checkouts"):
        plan = _plan(getattr(batch, name)(spark, sf_small))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(batch.recent_user_sessions(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_topic_messages_are_parsed_once(spark, sf_small):
    plan = _plan(streams.topic_to_product_counts(spark, sf_small))
    physical = plan[plan.index("== Physical Plan =="):] if "== Physical Plan ==" in plan else plan
    assert physical.count("from_json(") == 1
    plan = _plan(collector_intake(read_table(spark, sf_small, "topic_records")))
    physical = plan[plan.index("== Physical Plan =="):] if "== Physical Plan ==" in plan else plan
    assert physical.count("parseJson(") == 1


def test_hot_key_paths_partition_by_key_and_hour(spark, sf_small):
    for name in ("deduplicated_sessions", "deduplicate_checkouts", "serve_live_session_features"):
        plan = _plan(getattr(batch, name)(spark, sf_small))
        assert "hashpartitioning(__key" in plan and "__bucket" in plan, name
        assert "Window" in plan, name


def test_trending_read_skips_older_dates(spark, sf_small):
    plan = _plan(batch.trending_from_salted_counts(spark, sf_small))
    assert "GreaterThanOrEqual(client_timestamp" in plan and "LessThan(client_timestamp" in plan
