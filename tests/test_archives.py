"""Archives are split by member, and a member that holds the separating bytes stays whole."""

from __future__ import annotations

import csv
import io
import random
import zipfile

from velotide.sources import archives

COLUMNS = ("id", "note")
ODD = ['a "quoted" one', "comma, and\nline\r\nbreak", "back\\slash", " blanks ", "é ñ", "", "3000.00"]


def _text(rows) -> str:
    out = io.StringIO(newline="")
    csv.writer(out).writerows([("note", "other", "id"), *((note, "x", i) for i, note in rows)])
    return out.getvalue()


def _read(spark, path):
    rows = archives.read_archived_rows(spark, path, (*COLUMNS, "absent")).collect()
    assert all(r.absent is None for r in rows)
    return sorted((r.source_file, int(r.id), r.note) for r in rows)


def test_members_go_to_different_tasks(spark, tmp_path):
    """Made-up rows with everything that CSV has to quote."""
    rng, want = random.Random(2), []
    with zipfile.ZipFile(tmp_path / "big one.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for name in ("one.csv", "folder/two.CSV"):
            rows = [(i, rng.choice(ODD) + str(rng.random())) for i in range(20_000)]
            z.writestr(name, _text(rows))
            want += [(name.rsplit("/", 1)[-1], *r) for r in rows]
        z.writestr("notes.txt", "not a table")
        z.writestr("none.csv", "")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "150000")
    try:
        assert _read(spark, str(tmp_path / "*.zip")) == sorted(want)
        tasks = archives.read_archived_rows(spark, str(tmp_path / "*.zip"), COLUMNS).selectExpr(
            "source_file", "spark_partition_id() part").distinct().collect()
        assert len({r.part for r in tasks}) == len({r.source_file for r in tasks}) == 2
    finally:
        spark.conf.set(key, before)


def test_separating_bytes_inside_a_member(spark, tmp_path):
    """Stored without compression, so the bytes are there as written; sizes known and not."""
    rows = [(1, "PK\x03\x04" + "x" * 100), (2, "y" * 100 + "PK\x03\x04")]
    with zipfile.ZipFile(tmp_path / "stored.zip", "w") as z:
        z.writestr("a.csv", _text(rows))
    assert _read(spark, str(tmp_path / "stored.zip")) == [("a.csv", *r) for r in rows]

    class Unseekable(io.RawIOBase):
        """A target like a pipe: sizes follow the content instead of leading it."""

        def __init__(self):
            self.data = bytearray()

        def writable(self):
            return True

        def write(self, some):
            self.data += some
            return len(some)

    target = Unseekable()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("b.csv", _text(rows))
        z.writestr("c.csv", _text(rows))
    (tmp_path / "piped.zip").write_bytes(target.data)
    assert _read(spark, str(tmp_path / "piped.zip")) == [(f, *r) for f in ("b.csv", "c.csv") for r in rows]
