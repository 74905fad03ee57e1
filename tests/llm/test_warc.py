import gzip
import hashlib
import os

from rateseries.llm.warc import read_archives, write_archives


def test_archives_give_back_all_pages(spark, scratch):
    big, other = "<p>ü" * 400, "<p>y" * 400
    rows = [(i, f"http://a/{i}", big if i % 3 else other + str(i)) for i in range(200)]
    rows += [(300, None, None), (301, "", ""), (302, "u\r\nX: y", "small"), (303, "v", "small"), (5, "again", big), (None, "n", "x")]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, refers_to int")
    write_archives(pages.repartition(4), f"{scratch}/a", file_bytes=2_000)
    want = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = 199 if html == big and page_id != 199 else None
        kind = "response" if refers_to is None else "revisit"
        url = url and url.replace("\r\n", "%0D%0A")
        digest = hashlib.sha1(payload).hexdigest()
        want.append((page_id, url, kind, refers_to, len(payload), digest, payload if refers_to is None else None))
    found = [(*r[:6], r[6] if r[6] is None else bytes(r[6])) for r in read_archives(spark, f"{scratch}/a").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)

    names = sorted(os.listdir(f"{scratch}/a/archives"))
    assert len(names) > 4 and all(name.endswith(".warc.gz") for name in names)
    assert gzip.open(f"{scratch}/a/archives/{names[0]}").readline() == b"WARC/1.1\r\n"


def test_same_pages_give_the_same_files(spark, scratch):
    pages = spark.createDataFrame([(i % 40, "u", f"{i}" * 50) for i in range(100)], "page_id long, url string, html string")
    contents = []
    for name in ("a", "b"):
        write_archives(pages.coalesce(1), f"{scratch}/{name}")
        folder = f"{scratch}/{name}/archives"
        contents.append({f: open(f"{folder}/{f}", "rb").read() for f in os.listdir(folder)})
    assert contents[0] == contents[1]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").collect() == []
