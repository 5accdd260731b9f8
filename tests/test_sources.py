"""File readers: CSV exports in reading order and plain-text post streams (files made up here)."""

import os
import tempfile

from postpulse.sources import freq_csv
from postpulse.streaming import live, runner


def test_csv_files_last_line_wins(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("word,1\nother,3\nword,2\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("word,7\nbad line\n")
    lines = freq_csv.read_lines(spark, folder)
    assert sorted((r.file_name, r.line_no, r.line_id) for r in lines.collect())[0] == ("a.csv", 1, 1)
    valid, quarantine = freq_csv.parse_lines(lines)
    got = {r.word: r.freq for r in freq_csv.latest_frequencies(valid).collect()}
    assert got == {"word": 7, "other": 3} and quarantine.count() == 1


def test_text_stream_feeds_running_totals(spark):
    folder = tempfile.mkdtemp(prefix="txt-")
    os.makedirs(os.path.join(folder, "in"))
    with open(os.path.join(folder, "in", "posts.txt"), "w") as fh:
        fh.write("#a #b\n#a\n")
    stream = runner.read_post_stream(spark, "text", os.path.join(folder, "in"), location="X")
    totals = live.term_pairs(stream, ("tag",), []).groupBy("location", "term").count()
    q = (totals.writeStream.outputMode("complete").format("memory").queryName("txt_totals")
         .option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.term: r["count"] for r in spark.sql("select * from txt_totals").collect()}
    assert got == {"#a": 2, "#b": 1}
