"""The command-line entry point drives the same jobs."""

import os

from eventlane import storage
from eventlane.__main__ import main


def test_live_folder_audits(spark):
    topic, out, cp = storage.new_folder(spark, "topic"), storage.new_folder(spark, "out"), storage.new_folder(spark, "cp")
    from eventlane.schemas import RECORD

    spark.createDataFrame([(b"device", b"{}", "device-events", 0, i, None, 0) for i in range(5)], RECORD).write.parquet(topic)
    assert main(["ingest", "--offline-topic", topic, "--landing", out, "--checkpoint", cp,
                 "--trigger", "available-now", "--starting", "earliest"], spark) == 0
    dest, manifest, dcp = storage.new_folder(spark, "store"), storage.new_folder(spark, "manifest"), storage.new_folder(spark, "dcp")
    main(["deliver", "--landing", out, "--dest", dest, "--manifest", manifest, "--checkpoint", dcp, "--trigger", "available-now"], spark)
    rec, orph = storage.new_folder(spark, "rec"), storage.new_folder(spark, "orph")
    assert main(["reconcile", "--landing", out, "--dest", dest, "--out", rec], spark) == 0
    assert {r["status"] for r in spark.read.parquet(rec).collect()} == {"ok"}
    assert main(["orphans", "--landing", out, "--out", orph], spark) == 0
    assert spark.read.parquet(orph).count() == 0
