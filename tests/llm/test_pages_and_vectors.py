"""Archives by an exact round trip, vector links against brute force."""

import numpy as np

from starledger.llm.neighbours import link_vectors
from starledger.llm.warc import archive_files, build_index, find_captures, read_captures, unpack, write_archives
from starledger.session import new_work_dir


def test_archives_round_trip(spark):
    # Invented pages; one holds text that looks like a record of its own.
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>"
    big = "é" * 600
    rows = [(1, "http://a.example/x?q=1", big), (2, "http://b.example/\r\nX: y", big), (3, None, None), (4, "http://[bad", tricky),
            (5, "http://a.example/x?q=1", "short"), (6, "http://c.example/", "short")]
    path = new_work_dir(spark, "pages")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    assert archive_files(spark, path).count() > 0
    index = build_index(spark, path, captures=2)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload, r.payload_bytes) for r in read_captures(spark, path, unpack(index)).collect()}
    assert got == {1: ("revisit", 2, None, 1200), 2: ("response", None, big, 1200), 3: ("response", None, "", 0),
                   4: ("response", None, tricky, len(tricky)), 5: ("response", None, "short", 5), 6: ("response", None, "short", 5)}
    found = read_captures(spark, path, find_captures(index, ["http://a.example/x?q=1"])).collect()
    assert sorted(r.page_id for r in found) == [1, 5]


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [v.tolist() for v in centres[draw.integers(0, 12, 300)] + draw.normal(scale=0.2, size=(300, 8))]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [float("nan")] * 8, [None] * 8, [1.0, 2.0], [2.0, 4.0]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>"), block=64).collect()}
    group, links = list(range(len(vectors))), np.zeros((len(vectors),) * 2, bool)
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors):
            if i != j and usable(a) and usable(b) and len(a) == len(b):
                x, y = np.float32(a).astype(float), np.float32(b).astype(float)
                links[i, j] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95
    for _ in vectors:
        for i, j in np.argwhere(links):
            group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (int(links[i].sum()), group[i]) for i in range(len(vectors))}
