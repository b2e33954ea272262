"""Test that shards are contiguous, balanced and complete."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from giftpanel.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import make_edge_case_texts, generate_text, create_texts_df
from tests.support import assert_same_rows, collect_rows


def test_balances_shards_under_skew_without_splitting_small_groups(
    spark, tmp_path, uneven_slices
):
    rng = random.Random(0)
    texts = [generate_text(rng.randint(5, 20), seed) for seed in range(300)] * 4 + [
        generate_text(150, 1000)
    ]
    rows = [
        *enumerate(texts),
        *[(7, "a repeated row " * 5)] * 700,
        (None, None),
        (None, ""),
    ]
    sharded_df = shard_documents(create_texts_df(spark, rows), 10)
    actual = sorted(
        collect_rows(
            sharded_df.select("shard", "slot", "size", "row.doc_id", "row.text")
        )
    )
    assert_same_rows(
        [row[2:] for row in actual],
        [(len((text or "").encode()) + 8, n, text) for n, text in rows],
    )

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for shard, _, size, _, text in actual:
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 10)
        <= max(row[2] for row in actual)
        for shard in range(10)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "a repeated row " * 5
    ]
    assert len(list(groupby(row[4] for row in actual))) == len(shards_by_text)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, n_rows in Counter(row[0] for row in actual).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_shard_boundaries_match_global_cumulative_sum(spark, uneven_slices):
    rows = [(n, generate_text(n % 50, n)) for n in range(400)] + make_edge_case_texts()[
        :7
    ]
    sizes = [len(text or "") + 1 for _, text in rows]
    shards = [
        (2 * sum(sizes[:i]) + size) * 500 // (2 * sum(sizes))
        for i, size in enumerate(sizes)
    ]
    expected = [
        (row[0], shard, shards[:i].count(shard))
        for i, (row, shard) in enumerate(zip(rows, shards))
    ]
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    sharded_df = assign_shards(
        create_texts_df(spark, rows[::-1]), size, F.col("doc_id"), n_shards=500
    )
    assert_same_rows(sharded_df.select("row.doc_id", "shard", "slot"), expected)
