"""Jump hashing against its definition, one key at a time, and gapless places in the shards."""

import numpy as np
import pytest

from tillstar.llm import sharding
from tillstar.llm.sharding import deal_into_shards, jump_hash, write_shards


def one_by_one(key: int, shards: int) -> int:
    stays, following = -1, 0
    while following < shards:
        stays = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((stays + 1) * (2**31 / ((key >> 33) + 1)))
    return stays


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_jump_hash_equals_its_definition(shards):
    keys = np.array([0, 1, -1, 2**62, -(2**63), *range(500)], dtype=np.int64)
    assert jump_hash(keys, shards).tolist() == [one_by_one(int(k) % 2**64, shards) for k in keys]


def places(rows):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    return {s: sorted(slots) for s, slots in by_shard.items()}


def test_rows_fill_shards_without_gaps_and_move_only_into_a_new_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP_ROWS", 50)
    # Repeated rows, repeated and null keys, and columns that bear the names of the new ones.
    rows = [(i % 1900 if i % 100 else None, f"text {i % 7}", "old", i) for i in range(2000)] + [(5, "same", "old", 1)] * 3
    df = spark.createDataFrame(rows, "id long, row string, shard string, start int")
    dealt = deal_into_shards(df, "id", 4)
    assert dealt.columns == ["id", "row", "start", "shard", "slot", "grown_shard"]
    got = dealt.collect()
    assert len(got) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in places(got).values()) and len(places(got)) == 4
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    assert 0.1 < sum(r.grown_shard == 4 for r in got) / len(got) < 0.3
    assert len({r.shard for r in got if r.id is None}) == 1
    grown = {(r.id, r.shard) for r in deal_into_shards(df, "id", 5).collect()}
    assert grown == {(r.id, r.grown_shard) for r in got}
    again = deal_into_shards(df.repartition(7), "id", 4).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    write_shards(dealt, str(tmp_path / "shards"))
    assert places(spark.read.parquet(str(tmp_path / "shards")).collect()) == places(got)


def test_empty_table_and_wrong_number_of_shards(spark):
    empty = spark.createDataFrame([], "id string, text string")
    assert deal_into_shards(empty, "id", 3).collect() == []
    with pytest.raises(ValueError):
        deal_into_shards(empty, "id", 0)
