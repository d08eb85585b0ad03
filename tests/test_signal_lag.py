"""The first record after each signal, however both topics are cut into batches."""

import datetime as dt
import random

import pytest

from lexiflow.sources.tables import CONTROL_RECORDS, TAGGED_RECORDS, read_folder_stream
from lexiflow.streaming.lag import run_signal_lag

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("files", [1, None])
def test_batches_change_nothing(spark, scratch, files):
    chosen = random.Random(9)
    records = [(i, 0, i, T0 + dt.timedelta(minutes=chosen.randrange(300)), "NOM", None) for i in range(90)]
    control = [(i, 0, i, T0 + dt.timedelta(minutes=13 * i), None, "end" if i % 5 == 0 else "END") for i in range(24)] + [(99, 0, 99, T0 + dt.timedelta(minutes=299), None, "END")]
    for rows, schema, name in ((records, TAGGED_RECORDS, "tagged"), (control, CONTROL_RECORDS, "control")):
        for part in range(3):  # records come in any order, signals in that of their time
            own = rows[part::3] if name == "tagged" else rows[9 * part:9 * part + 9]
            spark.createDataFrame(own, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    handler = run_signal_lag(spark, read_folder_stream(spark, f"{scratch}/tagged", TAGGED_RECORDS, files),
                             read_folder_stream(spark, f"{scratch}/control", CONTROL_RECORDS, files), f"{scratch}/run")
    expected = []
    for sig_id, _, _, sent_at, _, value in control:
        if value == "END":
            later = min(((r[3], r[0]) for r in records if r[3] > sent_at), default=(None, None))
            expected.append((sig_id, later[1], later[0]))
    assert sorted(((r.sig_id, r.rec_id, r.produced_at) for r in handler.answers().collect())) == sorted(expected)
    assert handler.tables.read("firsts", handler.tables.latest("firsts")).count() <= len(control) + 1
