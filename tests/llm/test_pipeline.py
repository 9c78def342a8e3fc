"""Stage-by-stage tests for the corpus pipeline, using injected edge-case documents."""

from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shopledger.session import written
from tests.llm.corpus import documents, sample
from tests.llm.test_packing import assert_no_gaps
from tests.support import data_dir, rows_of, collect_values


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in sample("documents").to_pylist()
    ]
    rows = [
        (doc_id, text, "hot" if doc_id % 2 else source) for doc_id, text, source in rows
    ]
    labels = {row["doc_id"]: row["quality"] for row in sample("labels").to_pylist()}
    good_texts = sorted(
        (text for doc_id, text, _ in rows if labels.get(doc_id)), key=len
    )
    symbols = ["$$$ ", "%%% ", "&&& ", "*** "]
    injected_rows = {
        "copy": (1000, good_texts[-1], "hot"),
        "near copy": (1001, good_texts[-1] + " one more", None),
        "junk": (
            1002,
            "".join(map(str.__add__, good_texts[-2].split(), cycle(symbols))),
            "hot",
        ),
        "null": (1003, None, None),
        "empty": (1004, "", "hot"),
        "long": (1005, "\n".join(good_texts), None),
        "no id": (None, good_texts[-3][:900], None),
    }
    df = documents(spark, [*rows, *injected_rows.values(), injected_rows["long"]])
    columns, ids_by_stage = df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = written(stage(spark, df, data_dir("sf0.001")))
        ids_by_stage[name] = collect_values(df, "doc_id")

    assert [
        doc_id for doc_id in ids_by_stage["quality"] if doc_id is None or doc_id >= 1000
    ] == [1000, 1001, 1005, 1005, None]
    assert sum(
        labels.get(doc_id) == 1 for doc_id in ids_by_stage["quality"]
    ) >= 0.97 * len(good_texts)
    assert [doc_id for doc_id in ids_by_stage["near_duplicates"] if doc_id >= 1000] == [
        1005
    ]
    assert (
        set(ids_by_stage["mixing"])
        < set(ids_by_stage["near_duplicates"])
        < set(ids_by_stage["quality"])
    )
    assert len(set(ids_by_stage["mixing"])) == len(ids_by_stage["mixing"])
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])
    pieces = df.collect()
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert_no_gaps(pieces, 1024)


def count_mixed_by_source(spark, source_sizes):
    rows = [
        (n, "a few words", source)
        for n, source in enumerate(Counter(source_sizes).elements())
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, rows), data_dir("sf0.001")
    )
    return Counter(collect_values(mixed_df, "source"))


@pytest.mark.parametrize("tiny", [0, 400])
def test_balanced_sources_are_not_downsampled(spark, tiny):
    source_sizes = {f"source {n}": 110 + n for n in range(20)} | {
        f"tiny {n}": 1 for n in range(tiny)
    }
    assert count_mixed_by_source(spark, source_sizes) == source_sizes


def test_downsamples_only_dominant_source_even_with_tiny_source_present(spark):
    other_sizes = {f"source {n}": 90 + n for n in range(20)} | {"tiny": 1}
    mixed_counts = count_mixed_by_source(spark, {**other_sizes, "hot": 1000})
    assert 0.1 < mixed_counts["hot"] / mixed_counts.total() < 0.16
    assert {source: mixed_counts[source] for source in other_sizes} == other_sizes


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for table_name in ("documents", "labels"):
        pq.write_table(
            sample(table_name).slice(0, 0), tmp_path / f"{table_name}.parquet"
        )
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
