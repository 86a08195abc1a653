import gzip
import hashlib
import os
import random
from base64 import b32encode

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm.warc import _records, read_archives, run_archive_pages, write_archives


def expected(pages):
    last = {}
    for page, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    return {p: (len((h or "").encode()), b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), "response" if last[h or ""] == p else "revisit",
                None if last[h or ""] == p else last[h or ""]) for p, h in pages}


def test_pages_query(spark, sf_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "html").collect()]
    assert {r.page_id: tuple(r)[1:] for r in run_archive_pages(spark, sf_dir).collect()} == expected(pages)


@pytest.mark.parametrize("range_bytes", [37, 5000, 1 << 20])
def test_every_record_is_read_once_whatever_the_ranges(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    # Made-up payloads; stored gzip members inside them look like records to a careless reader.
    fake = gzip.compress(b"WARC/1.1\r\n\r\n", 0).decode("latin-1")
    pages = [(i, f"http://x/{i} \r\n", "".join(rng.choices("ab\x1f\x8b\x08é", k=rng.randint(0, 900))) + fake) for i in range(40)]
    pages += [(100, None, None), (101, "", ""), (102, "u", "same"), (103, "u", "same"), (-4, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("row", F.lit(1)).repartition(3)
    manifest = write_archives(frame, str(tmp_path / "out"))
    got = read_archives(manifest, range_bytes).collect()
    assert len(got) == len(pages)
    found = {int(r.record_id[10:-1]): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to[10:-1])) for r in got}
    assert found == expected([(p, h) for p, _, h in pages])
    assert {int(r.record_id[10:-1]): bytes(r.payload).decode() for r in got if r.payload} == {p: h for p, _, h in pages if h and found[p][2] == "response"}
    for name in os.listdir(tmp_path / "out"):
        if name.endswith(".warc.gz"):
            assert gzip.open(tmp_path / "out" / name).read().startswith(b"WARC/1.1\r\n")


def test_small_payloads_can_stay_responses_and_empty_tables(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    assert {r.record_type for r in read_archives(write_archives(frame, str(tmp_path / "a"), 5)).collect()} == {"response"}
    assert sorted(r.record_type for r in read_archives(write_archives(frame, str(tmp_path / "b"))).collect()) == ["response", "response", "revisit"]
    assert read_archives(write_archives(frame.filter(F.lit(False)), str(tmp_path / "c"))).count() == 0


def test_cut_off_and_damaged_records_fail_the_read():
    # Made-up records, corrupted on purpose.
    rng = random.Random(5)
    one, other = (gzip.compress(b"WARC/1.1\r\n\r\n" + bytes(rng.choices(b"abcdefgh", k=3000))) for _ in range(2))
    read = lambda data, begin=0: list(_records(pa.BufferReader(data), begin, len(data)))
    assert len(read(one + other)) == 2 and len(read(one + other, 1)) == 1
    middle = len(other) // 2
    for bad in (other[:middle], other[:12], other[:middle] + bytes(40) + other[middle + 40:]):
        with pytest.raises(ValueError, match="damaged WARC record"):
            read(one + bad)
    with pytest.raises(ValueError, match="damaged WARC record"):
        read(one + other[:middle], 1)
