"""CSV files of any header, quoting and line end, against Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tarmac.sources.csv_files import csv_rows, load_csv_files, read_csv_files
from tarmac.sources.feeds import BOOKINGS
from tarmac.streaming.hops import run_available

csv.field_size_limit(1 << 30)
# The rows in this file are made up for the tests.
ODD = [
    'booking_id,amount,note\r\nB1,10,"two\r\nlines"\r\nB2, 7 ,"say ""hi"", then go"\r\nB2, 7 ,"say ""hi"", then go"',
    'note,booking_id\n"C:\\new\\",B3\n"\\",B4\n,B5\n"",\n',
    'booking_date,booking_id\n\n2024-01-01,B6\n',
    "booking_id,amount,booking_date\n",
    "",
    'booking_id,note,note\nB7,"a\tb",é\u2028"x"\nB8,' + '"' + 'long ""text"", ' * 20000 + '"\n',
]


def expected(name: str, content: str) -> list[tuple]:
    records = list(csv.reader(io.StringIO(content, newline="")))
    out = []
    for record in records[1:]:
        fields = [(n, v) for n, v in zip(records[0], record) if v]
        known = dict(reversed([(n, v) for n, v in fields if n in BOOKINGS.columns]))
        rest = ",".join(json.dumps(n, ensure_ascii=False) + ":" + json.dumps(v, ensure_ascii=False)
                        for n, v in fields if n not in BOOKINGS.columns)
        out.append((*[known.get(c) for c in BOOKINGS.columns], "{" + rest + "}" if rest else None, name))
    return out


def files_of(spark, texts):
    rows = [(f"f{i}.csv", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, content string").withColumn("landed_at", F.lit("2024-01-01").cast("timestamp"))


def as_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.drop("_ingested_at").collect()), key=repr)


@pytest.mark.parametrize("at", range(len(ODD)))
def test_odd_files(spark, at):
    text = ODD[at]
    assert as_rows(csv_rows(files_of(spark, [text]), BOOKINGS)) == sorted(expected("f0.csv", text), key=repr)


def test_random_files(spark):
    draw, texts = random.Random(5), []
    for _ in range(60):
        names = draw.sample([*BOOKINGS.columns, "note", "channel", 'odd "name", x'], draw.randint(1, 9))
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=draw.choice(["\n", "\r\n"]))
        writer.writerow(names)
        for _ in range(draw.randint(0, 6)):
            writer.writerow(["".join(draw.choices('ab ,"\n\r\\\té', k=draw.randint(0, 6))) for _ in names])
        texts.append(out.getvalue())
    want = sorted((row for i, text in enumerate(texts) for row in expected(f"f{i}.csv", text)), key=repr)
    assert as_rows(csv_rows(files_of(spark, texts), BOOKINGS)) == want


def test_loading_files_again_adds_nothing(spark, tmp_path):
    files, table = files_of(spark, ODD), str(tmp_path / "bronze")
    some = load_csv_files(files.where("file_name < 'f2.csv'"), table, BOOKINGS).count()
    both = load_csv_files(files, table, BOOKINGS)
    again = load_csv_files(files, table, BOOKINGS)
    assert some == 7
    assert as_rows(again) == as_rows(both) == as_rows(csv_rows(files, BOOKINGS))


def test_files_on_disk_are_streamed_once(spark, tmp_path):
    folder, target, checkpoint = tmp_path / "landing", str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    (folder / "day1").mkdir(parents=True)
    for number, text in enumerate(ODD[:3]):
        (folder / "day1" / f"{number}.csv").write_text(text, newline="")
        rows = csv_rows(read_csv_files(spark, str(folder), stream=True), BOOKINGS)
        run_available(rows.writeStream.format("parquet"), checkpoint, target)
    stored = spark.read.parquet(target)
    plain = csv_rows(read_csv_files(spark, str(folder)), BOOKINGS)
    assert as_rows(stored) == as_rows(plain)
    assert stored.count() == 9
