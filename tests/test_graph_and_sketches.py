"""PageRank and hashtag components against brute force; sketches within their error bounds."""

import numpy as np
from pyspark.sql import functions as F

from feeds import feed_frame, post
from postpulse.operators import graph as gr
from postpulse.plans.inputs import counting_stop, feed


def brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = {}
    for (s, t), w in edges.items():
        out[s] = out.get(s, 0.0) + w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in idx if v not in out)
        nxt += d * dangling / n
        for (s, t), w in edges.items():
            nxt[idx[t]] += d * r[idx[s]] * w / out[s]
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    # Mentions between made-up accounts, including a self-mention and repeats.
    rows = [post(1, "RT @Bob: hi @carol", handle="Ann"), post(2, "@ann @ann @dave", handle="bob", user=2),
            post(3, "@carol me", handle="Carol", user=3), post(4, "@bob and @BOB", handle="ann"),
            post(5, "no mentions", handle="eve", user=5)]
    nodes, edges = gr.mention_edges(feed_frame(spark, rows))
    got = {r.handle: r.score for r in gr.pagerank(nodes, edges, tol=1e-13).collect()}
    edge_map = {(r.src, r.dst): r.weight for r in edges.collect()}
    want = brute_pagerank({r.handle for r in nodes.collect()}, edge_map)
    assert set(got) == set(want) == {"ann", "bob", "carol", "dave", "eve"}
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_hashtag_components_match_union_find(spark, sf_small):
    posts = feed(spark, sf_small)
    got = {r.tag: (r.cluster, r.cluster_size) for r in
           gr.with_cluster_size(gr.connected_components(gr.tag_links(posts))).collect()}
    tag_sets = [set(r.tags) for r in posts.select("post_id", F.regexp_extract_all("text", F.lit(r"[^ \r\n]*#[^ \r\n]*"), 0).alias("tags"))
                .dropDuplicates(["post_id"]).collect() if r.tags]
    pair_posts = {}
    for tags in tag_sets:
        ordered = sorted(tags)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                pair_posts[(a, b)] = pair_posts.get((a, b), 0) + 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), n in pair_posts.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    assert got == want
