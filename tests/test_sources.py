"""Sources and sinks: no overwrite of an input,
storage listings."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from idolake.sources.sinks import CODEC, write_table


def test_write_refuses_to_overwrite_its_input(spark):
    base = tempfile.mkdtemp(prefix="idolake-sink-")
    spark.range(5).write.parquet(base + "/t")
    df = spark.read.parquet(base + "/t")
    with pytest.raises(ValueError):
        write_table(df, base + "/t")
    with pytest.raises(ValueError):
        write_table(df, base)
    write_table(df, base + "/u")
    assert spark.read.parquet(base + "/u").count() == 5


def test_table_keeps_awkward_column_names(spark):
    base = tempfile.mkdtemp(prefix="idolake-names-")
    df = spark.createDataFrame([(1, "x", "y")], "`Stage Name` bigint, `Orig. Memb.` string, "
                                                "`a;b,(c)` string")
    write_table(df, base + "/t")
    back = spark.read.parquet(base + "/t")
    assert back.columns == ["Stage Name", "Orig. Memb.", "a;b,(c)"]
    assert [tuple(r) for r in back.collect()] == [(1, "x", "y")]


def test_tables_are_compressed_with_zstandard_unless_the_session_says_otherwise(spark):
    base = tempfile.mkdtemp(prefix="idolake-codec-")

    def codecs(name):
        write_table(spark.range(5), f"{base}/{name}")
        return {pq.ParquetFile(part).metadata.row_group(0).column(0).compression
                for part in Path(base, name).glob("*.parquet")}

    assert codecs("default") == {"ZSTD"}
    spark.conf.set(CODEC, "gzip")
    try:
        assert codecs("chosen") == {"GZIP"}
    finally:
        spark.conf.unset(CODEC)


def test_command_line_lists_and_runs(capsys, spark, small_root):
    from idolake.__main__ import main, named_queries
    found = named_queries()
    assert "genre_performance" in found and "stream_latest_metrics" in found
    assert main(["list"]) == 0
    assert "genre_performance" in capsys.readouterr().out
    assert main(["run", "no_such_query", small_root]) == 2
