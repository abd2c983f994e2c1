"""The Avro stream audit over files made up here, empty and unreadable ones included."""

from __future__ import annotations

from tableaudit.plans.ledger import load_ledger
from tableaudit.streaming.avro_audit import stream_avro_audit
from test_file_audit import COLUMNS, damaged, landing
from test_ledger import metrics_of


def test_each_file_is_audited_once(spark, tmp_path, landing):
    paths = [str(tmp_path / name) for name in ("ledger", "checkpoint", "unreadable")]
    run = lambda: stream_avro_audit(spark, landing.root, COLUMNS, *paths, max_files_per_trigger=2).awaitTermination()
    landing.avro("in/y/avro", "s 1", 1, [(1, "A", 1.0), (2, None, -1.0)])
    landing.avro("in/y/avro", "s 1", 2, [])
    damaged(landing, "in/y/avro/s/userdata3.avro")
    run()
    run()
    landing.avro("in/y/avro", "s 1", 4, [(3, "C", 1.0)])
    run()
    rows = load_ledger(spark, paths[0]).collect()
    assert sorted(p for r in rows for p in r.input_files) == [f"in/y/avro/s 1/userdata{i}.avro" for i in (1, 2, 4)]
    assert sum(metrics_of(r)["Size", "*"][1] for r in rows) == 3
    assert [r.path for r in spark.read.parquet(paths[2]).collect()] == ["in/y/avro/s/userdata3.avro"]
