from __future__ import annotations

import zlib

from tessera.llm.sharding import balance, place, read_map, rebalance, save_map, slot_records, slot_sizes


def test_sizes_and_checksums(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for r in slot_records(documents).collect():
        raw = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))


def test_shards_hold_nearly_equal_bytes_and_gapless_positions(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")
    records = slot_records(docs, slots=512)
    sizes = slot_sizes(records)
    placed = balance({slot: size for slot, (size, _) in sizes.items()}, 5, slots=512)
    shards: dict[int, list] = {}
    for r in place(records, placed, sizes).collect():
        shards.setdefault(r["shard"], []).append((r["position"], r["size"]))
    held = [sum(size for _, size in rows) for rows in shards.values()]
    assert len(shards) == 5 and max(held) - min(held) < 0.01 * sum(held)
    assert all(sorted(p for p, _ in rows) == list(range(len(rows))) for rows in shards.values())


def test_editing_the_map_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    old = balance(sizes, 4, slots=1000)
    new = balance(sizes, 5, slots=1000, current=old)
    moved = [(a, b) for a, b in zip(old, new, strict=True) if a != b]
    assert all(b == 4 for _, b in moved) and 180 <= len(moved) <= 220


def test_maps_are_stored_by_version(spark, scratch):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('y', cast(id as int)) as text")
    records = slot_records(docs, slots=64)
    folder = f"{scratch}/map"
    save_map(spark, folder, [0] * 64, version=1)
    assert rebalance(spark, records, folder, shards=2) == 2
    assert read_map(spark, folder, version=1) == (1, [0] * 64)
    version, placed = read_map(spark, folder)
    assert version == 2 and set(placed) == {0, 1}
