import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, settings, values
from tillhouse.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    resample_documents,
)

# Document count per source, sorted by code point with null last.
SOURCES = {"": 30, "B": 200, "a": 3, "b": 40, "é": 9, "😀": 60, None: 25}
RECIPE = MixConfig(block_words=16, shard_blocks=500)


def redistribute_targets(sizes, weights, total):
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (total - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    texts = [*EDGE_CASE_TEXTS, *["w " * rng.randint(600, 1_000) for _ in sources]]
    return [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs_df = documents(spark, rows)
    return mix_sources(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]), RECIPE)


def test_targets_are_capped_redistributed_and_met(mix, rows):
    mixed_rows = mix.documents.collect()
    sizes = Counter()
    sampled_words = Counter()
    assert sorted((row.id, row.size) for row in mixed_rows) == [
        (row[0], len(split_words(row[1]))) for row in rows
    ]
    for row in mixed_rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = redistribute_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(SOURCES)}, sizes.total()
    )
    assert targets["a"] == 3 * sizes["a"] and targets["B"] < sizes["B"]
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 2 * mix.block_words
        epochs = sampled_words[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    sources = {row.source: row for row in mix.documents.collect()}
    names = sorted(sources, key=lambda name: (name is not None, name))
    allocated = Counter()
    expected = Counter()
    for block_idx in range(
        round(sum(row.source_size for row in sources.values()) / mix.block_words)
    ):
        eligible = [
            name
            for name in names
            if (allocated[name] + 1) * mix.block_words <= 3 * sources[name].source_size
        ]
        selected = max(
            eligible, key=lambda name: sources[name].target / (2 * allocated[name] + 1)
        )
        allocated[selected] += 1
        expected[block_idx // RECIPE.shard_blocks, selected] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == expected


def test_blocks_are_full_and_plan_has_no_python_udfs_or_cartesian_joins(mix):
    assert values(mix.pieces.groupBy("seat").sum("words").drop("seat").distinct()) == [
        RECIPE.block_words
    ]
    plan = mix.documents._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_mix_is_deterministic_across_partitioning_and_row_order(
    spark, mix, rows, without_broadcasts
):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        docs_df = documents(spark, reversed(rows))
        rerun_mix = mix_sources(
            docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]), RECIPE
        )
        assert values(rerun_mix.documents, "id", "taken") == values(
            mix.documents, "id", "taken"
        )


def test_small_sources_meet_targets_in_large_corpus(spark):
    sizes = {
        "large": [11_000] * 100,
        "light": [40] * 5,
        "small": [60, 0, 41],
        "tiny": [1],
    }
    texts = [("w " * size, source) for source in sizes for size in sizes[source]]
    docs_df = documents(
        spark, [(n, text, None, source) for n, (text, source) in enumerate(texts)]
    )
    weights = [("large", 1.0), ("light", 2e-6), ("small", 1.0), ("tiny", 1.0)]
    mix = mix_sources(docs_df, make_df(spark, "source string, weight double", weights))
    assert mix.block_words > 3
    sampled_words = dict(values(mix.documents.groupBy("source").sum("taken")))
    assert (sampled_words["light"], sampled_words["small"], sampled_words["tiny"]) == (
        2,
        303,
        3,
    )
    assert (
        abs(sum(sampled_words.values()) - sum(map(sum, sizes.values())))
        <= mix.block_words / 2
    )
    block_indices, word_counts = zip(
        *sorted(mix.pieces.groupBy("seat").sum("words").collect())
    )
    assert block_indices == tuple(range(len(block_indices)))
    assert sorted(count for count in word_counts if count != mix.block_words) == [
        2,
        3,
        3,
    ]
    assert resample_documents(docs_df, mix).where("source = 'tiny'").count() == 3


def test_resampling_handles_null_ids_zero_or_missing_weights_and_extra_columns(spark):
    rows = [
        (None, "a b", None, "rare"),
        (None, "a b", None, "rare"),
        (1, None, None, "rare"),
    ]
    rows += [(2, "w " * 4, None, "unweighted"), (3, "w " * 4, None, "weightless")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "taken", "times", "weight", "origin"
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("rare", 1.0), ("weightless", 0.0), ("absent", 5.0)],
    )
    resampled_df = resample_documents(docs_df, mix_sources(docs_df, weights_df))
    assert resampled_df.columns == docs_df.columns
    assert values(resampled_df, "doc_id", "text") == [(None, "a b")] * 6


@pytest.mark.parametrize("given", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, given):
    docs_df = documents(spark, given)
    result_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).documents
    assert values(result_df, "id", "size", "source_size", "target", "taken") == [
        (n, 0, 0, 0.0, 0) for n, _ in given
    ]
