from random import Random

import pytest

import corpus_pipeline
from lapseguard.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(rows, items):
        docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = make_df(
            spark, "item_id bigint, text string", list(enumerate(items))
        )
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_rows(spark, folder):
    rng = Random(1)
    item = random_text(rng, 20)
    clean = [
        (n, random_text(rng, 100), "aa", rng.choice(["x", "y", None]))
        for n in range(60)
    ]
    clean += [
        (60, random_text(rng, 20_000), None, "z"),
        (None, random_text(rng, 100), "aa", "x"),
    ]
    non_alphabetic = [
        (100, None, "aa", "x"),
        (101, "", None, None),
        (102, "12 !", "aa", "x"),
    ]
    duplicates = [clean[0], (200, clean[1][1].upper(), "aa", "y")]
    duplicates += [(201, f"{clean[2][1]} ko", "aa", "y")]
    contaminated = [
        (300, f"{random_text(rng, 300)} {item} {random_text(rng, 300)}", "aa", "x")
    ]
    input_dir = folder(clean + non_alphabetic + duplicates + contaminated, [item, None])

    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    _, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        to_row_multiset(result.select("doc_id", "text", "lang", "source"))
        for result in results
    )
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert language_filtered == to_row_multiset(clean + duplicates + contaminated)
    assert deduplicated == to_row_multiset(clean + contaminated)
    assert decontaminated == to_row_multiset(clean)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed
    assert len(set(values(results[-1], "shard", "slot"))) == mixed.total()
    assert_conflicting_columns_preserved(results[-1])


def test_empty_corpus_produces_empty_shards(spark, folder):
    result = corpus_pipeline.run(spark, folder([], []))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
