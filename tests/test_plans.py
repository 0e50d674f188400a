"""Physical plan shape: filters and column pruning reach the scan, decoding
happens once, nothing runs in Python, and reports shuffle no payload bytes."""

import re

from eventlane import storage
from eventlane.plans import queries as q
from eventlane.streaming.ingest import AVAILABLE_NOW, ingest, run_to_end


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_ingest_is_one_narrow_stage_without_copies(spark, sf001):
    out, cp = storage.new_folder(spark, "out"), storage.new_folder(spark, "cp")
    query = ingest(spark, q.topic_of(sf001), out, cp, trigger=AVAILABLE_NOW, starting="earliest", drop_repeats=False)
    run_to_end(query)
    plan = query._jsq.explainInternal(False)
    assert not exchanges(plan)
    assert plan.count("from_json") == 1
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,device-events)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_decode_reads_only_needed_columns(spark, sf001):
    df = q.decode_events(spark, sf001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    plan = executed(df)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "key" not in schema and "timestampType" not in schema


def test_reports_shuffle_no_payloads(spark, sf001):
    for name in ["events_per_minute", "partition_offset_summary", "hot_key_report", "device_daily_activity",
                 "normalize_event_time", "decode_quality_summary", "late_events_report"]:
        plan = executed(getattr(q, name)(spark, sf001))
        first = plan.split("Exchange hashpartitioning", 1)
        assert len(first) == 2 or "ExistingRDD" in plan, name
        for line in exchanges(plan):
            assert "value#" not in line, (name, line)


def test_each_payload_is_parsed_once(spark, sf001):
    for name in ["decode_events", "flatten_devices", "normalize_event_time", "late_events_report",
                 "device_daily_activity", "distinct_devices_per_day_approx", "arrival_delay_quantiles_approx",
                 "duplicate_event_ids", "device_clock_skew", "landed_line_text"]:
        optimized = getattr(q, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("from_json(") == 1, name
