"""Texts written as files come back unchanged, as a batch and as a stream."""

from quarry.plans import speeches
from quarry.sources.corpus import read_text_files, write_text_files

ROWS = [("ABCD_25_1970.txt", "﻿À line\r\nnext\n\n"), ("XYZ_26_1971.txt", ""), ("a b+c%20é.txt", "x"), ("bad.txt", "y"), ("", "no name"), ("a/b.txt", "z"), ("..", "z"), (None, "z")]


def test_round_trip(spark, tmp_path):
    folder = f"{tmp_path}/files"
    assert write_text_files(spark.createDataFrame(ROWS, "file_name string, text string"), folder) == 4
    assert dict(read_text_files(spark, folder).collect()) == dict(ROWS[:4])
    query = (read_text_files(spark, folder, stream=True).writeStream.format("memory").queryName("new_files")
             .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert dict(spark.table("new_files").collect()) == {name: text for name, text in ROWS[:4] if text}


def test_corpus_from_files_equals_corpus_from_the_table(spark, data_root):
    from quarry.session import scratch_path
    from quarry.sources.tables import read_table
    for name in ("sf0.01", "odd"):
        folder = scratch_path(spark, "test-speeches")
        write_text_files(read_table(spark, f"{data_root}/{name}", "speeches"), folder)
        got, want = speeches.speech_files_load(spark, folder), speeches.speech_corpus_load(spark, f"{data_root}/{name}")
        assert got.columns == want.columns and got.count() == want.count() and got.exceptAll(want).isEmpty()
