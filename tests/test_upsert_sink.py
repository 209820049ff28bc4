"""The upsert sink keeps the newest row per key across batches and
replays: compared with a plain dictionary updated batch by batch."""

from __future__ import annotations

from trafficlens.streaming.sinks import UpsertSink

SCHEMA = "url string, views bigint, last_id bigint"

# Each batch carries the new values of the keys it changed; None is a key too.
BATCHES = [
    [("/home", 1, 10), ("/cart", 1, 11), (None, 1, 12)],
    [("/home", 3, 20), ("/lander-1", 1, 21)],
    [("/cart", 2, 30), (None, 4, 31)],
    [("/home", 5, 40), ("/products", 1, 41)],
]


def _expected(upto: int) -> list:
    table = {}
    for batch in BATCHES[:upto]:
        for url, views, last_id in batch:
            table[url] = (url, views, last_id)
    return sorted(table.values(), key=repr)


def _read(spark, sink):
    return sorted((tuple(r) for r in sink.read(spark).select("url", "views", "last_id").collect()), key=repr)


def test_newest_row_per_key_with_replay(spark, tmp_path):
    sink = UpsertSink(str(tmp_path / "sink"), ["url"])
    assert sink.read(spark) is None
    for i, batch in enumerate(BATCHES[:2]):
        sink(spark.createDataFrame(batch, SCHEMA), i)
    assert _read(spark, sink) == _expected(2)

    # A replay of a stored batch is ignored.
    sink(spark.createDataFrame([("/home", 99, 99)], SCHEMA), 1)
    assert _read(spark, sink) == _expected(2)

    # Batch 10 is newer than batch 9, also where names are compared as text.
    for i, batch in enumerate(BATCHES[2:], start=9):
        sink(spark.createDataFrame(batch, SCHEMA), i)
    assert _read(spark, sink) == _expected(4)
