"""Mixing and sharding keep all rows and stay close to their targets."""

from collections import Counter

import pytest

from quarry.llm import mixing, sharding


def test_every_prefix_of_the_schedule_is_within_one_block():
    shares = mixing.whole_shares({"a": 5, "b": 3.3, None: 1, "c": 0.01}, 1000)
    seen = Counter()
    for n, (source, block, slot) in enumerate(mixing.fair_slots(shares), 1):
        assert slot == n - 1 and block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - n * share / 1000) < 1 for s, share in shares.items())
    assert seen == shares


def test_shares_are_close_to_the_given_weights():
    weights = {"large": 0.2, **{f"s{i}": 0.8 / 19 for i in range(19)}}
    shares = mixing.whole_shares(weights, 10_000)
    assert shares["large"] == 2000 and all(abs(shares[s] - w * 10_000) < 1 for s, w in weights.items())
    tiny = mixing.whole_shares({"large": 1e9, "next": 5e8, **{i: 1 for i in range(90)}}, 100)
    assert sum(tiny.values()) == 100 and min(tiny.values()) == 1 and tiny["large"] > tiny["next"]


def test_mix_keeps_every_row_once(spark):
    rows = [(i, "big" if i % 3 else None, 7) for i in range(900)] + [(5, "big", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot_ int")
    got = mixing.mixed(docs, {"big": 1, None: 1}, ["doc_id"], block_rows=10, period=10).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    first = Counter(r.source for r in got if r.mix_slot < 40)
    assert first == {"big": 200, None: 200}
    assert len({(r.mix_slot, r.mix_offset) for r in got}) == len(rows)
    with pytest.raises(Exception, match="no target weight"):
        mixing.mixed(docs, {"big": 1}, ["doc_id"]).collect()
    assert mixing.mixed(docs.limit(0), {"big": 1}, ["doc_id"]).count() == 0


def test_equal_items_go_to_the_least_loaded_shard():
    loads, one_by_one = [5.0, 0.0, 2.5, 9.0], [5.0, 0.0, 2.5, 9.0]
    want = [0] * 4
    for _ in range(23):
        k = one_by_one.index(min(one_by_one))
        one_by_one[k] += 1.5
        want[k] += 1
    assert sharding.spread_equal(loads, 1.5, 23) == want and loads == one_by_one


def test_shards_hold_whole_groups_and_equal_bytes(spark):
    rows = [(i, "x" * (i % 97)) for i in range(2000)] + [(None, None), (3, "x" * 3), (9999, "long" * 2000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int")
    got = sharding.shard_by_size(docs, shards=4).collect()
    assert len(got) == len(rows)
    load, slots, homes = Counter(), {}, {}
    for r in got:
        load[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(load.values()) - min(load.values()) < 200 and len(load) == 4
    assert sharding.shard_by_size(docs.limit(0)).count() == 0
