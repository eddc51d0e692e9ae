"""Shards keep their bounds, number their documents and move few when one is added."""

import zlib
from collections import Counter, defaultdict

from gamepulse.llm import sharding

SCHEMA = "doc_id long, text string, shard string, place int, size int"


def _check(rows, got, shards):
    sizes = lambda text: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, *sizes(t)) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_equal_counts_and_few_moves(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 7)
    rows = [(i, f"text {i % 900} é", "x", 1, None) for i in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_documents(frame.repartition(5), 8).collect()
    _check(rows, got, 8)
    again = sharding.shard_documents(frame.orderBy("text").coalesce(2), 8).collect()
    assert sorted(got) == sorted(again)
    more = {r.doc_id: r.shard for r in sharding.shard_documents(frame, 9).collect()}
    assert sum(more[r.doc_id] != r.shard for r in got) < 0.25 * len(rows)


def test_repeated_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 7)
    rows = [(5, f"t{i}", None, None, None) for i in range(200)] + [(5, "t", None, None, None)] * 50
    rows += [(None, None, None, None, None)] * 100 + [(6, "", None, None, None), (7, "long " * 50000, None, None, None)]
    _check(rows, sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 4).collect(), 4)
    few = spark.createDataFrame(rows[:3], SCHEMA)
    _check(rows[:3], sharding.shard_documents(few, 24).collect(), 24)
    assert sharding.shard_documents(few.limit(0), 24).count() == 0


def test_overflow_goes_to_the_next_shard_with_room():
    documents = {3: 40, 700: 5, 9000: 1, sharding.CELLS - 1: 30}
    places, owners = sharding._ring(6)
    bound, filled, expected = [13, 13, 13, 13, 12, 12], Counter(), Counter()
    clockwise = lambda place: [int(owners[(i + list(places >= place).index(True) if (places >= place).any() else i) % len(owners)]) for i in range(len(owners))]
    waiting = [(place, clockwise(place)) for place in sorted(documents) for _ in range(documents[place])]
    for hop in range(len(owners)):  # every document takes one step at a time
        left = []
        for place, route in waiting:
            if filled[route[hop]] < bound[route[hop]]:
                filled[route[hop]] += 1
                expected[place, route[hop]] += 1
            else:
                left.append((place, route))
        waiting = left
    got = Counter()
    for place, first, end, shard, _ in sharding.deal_places(documents, 6):
        got[place, shard] += end - first
    assert got == expected
    loose = sharding.deal_places(documents, 6, slack=10.0)
    assert len(loose) == 4  # with room for all, every place goes to its next shard
