"""Graph jobs against brute-force answers computed in plain Python on small hand-built credits."""

from __future__ import annotations

from collections import defaultdict, deque

import duckdb
import numpy as np

import compare

from lakekit import schemas
from lakekit.plans import credits_sql, graph

# Made-up credits: two components, a hot title, a repeated artist without birth year, self links.
CREDITS = [
    ("t1", "Ann", "1950", "t2,t3"), ("t1", "Bob", "\\N", "t1"), ("t1", "Cid", "1970", "t9, t2"),
    ("t2", "Bob", "\\N", "t1,"), ("t2", "Dee", "1980", "t3"),
    ("t3", "Eve", "1990", ""), ("t3", "Fay", None, "t4"),
    ("t4", "Eve", "1990", "t3"), ("t5", "Ann", "1951", "t5"),
    ("t6", "Gus", "2000", "t1,t1"), ("t6", "Hal", "2001", "t6"), ("t7", "Bob", "\\N", "t2"),
]


def credits_df(spark):
    rows = []
    for tid, name, birth, known in CREDITS:
        row = {c: None for c in schemas.MOVIE_CSV_COLUMNS}
        row.update(id=tid, tituloPincipal=tid, nomeArtista=name, anoNascimento=birth, titulosMaisConhecidos=known)
        rows.append(tuple(row[c] for c in schemas.MOVIE_CSV_COLUMNS) + ("f",))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.MOVIE_CSV_COLUMNS) + ", source_file string")


def _artist(name, birth):
    b = birth.strip() if birth else None
    return (name, int(b) if b and b.lstrip("+-").isdigit() else None)


def _bipartite():
    by_title = defaultdict(set)
    for tid, name, birth, _ in CREDITS:
        by_title[tid].add(_artist(name, birth))
    adj = defaultdict(set)
    for cast in by_title.values():
        for a in cast:
            adj[a] |= cast - {a}
    for cast in by_title.values():
        for a in cast:
            adj.setdefault(a, set())
    return by_title, adj


def _order(a):
    return (a[0], -1 if a[1] is None else a[1])


def test_components_match_union_find(spark):
    _, adj = _bipartite()
    comp = {}
    for a in adj:
        if a in comp:
            continue
        seen, todo = {a}, [a]
        while todo:
            for b in adj[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        least = min(seen, key=_order)
        for b in seen:
            comp[b] = (least, len(seen))
    got = {(r.nomeArtista, r.birth_year): ((r.component_name, r.component_birth), r.component_size)
           for r in graph.costar_components(credits_df(spark)).collect()}
    assert got == comp


def test_hops_match_breadth_first_search(spark):
    by_title, adj = _bipartite()
    start = by_title["t1"]
    dist = {a: 0 for a in start}
    todo = deque(start)
    while todo:
        a = todo.popleft()
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                todo.append(b)
    got = {(r.nomeArtista, r.birth_year): r.hops for r in graph.artist_hops_from_title(credits_df(spark)).collect()}
    assert got == dist
    assert graph.busiest_title(credits_df(spark)) == "t1"


def test_link_rank_matches_linear_solve(spark):
    edges = set()
    nodes = set()
    for tid, _, _, known in CREDITS:
        nodes.add(tid)
        for item in (known or "").replace(", ", ",").split(","):
            if item:
                nodes.add(item)
                if item != tid:
                    edges.add((tid, item))
    names = sorted(nodes)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    m = np.zeros((n, n))
    for s in names:
        targets = out.get(s)
        if targets:
            for d in targets:
                m[idx[d], idx[s]] += 1.0 / len(targets)
        else:
            m[:, idx[s]] += 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    default = {r.title_id: r.rank for r in graph.title_link_rank(credits_df(spark)).collect()}
    assert all(abs(default[name] - want[idx[name]]) <= 1e-4 * want[idx[name]] for name in names)
    got = {r.title_id: r.rank for r in graph.title_link_rank(credits_df(spark), tolerance=1e-9).collect()}
    assert set(got) == set(names)
    for name in names:
        assert abs(got[name] - want[idx[name]]) <= 1e-6 * want[idx[name]]


def test_graph_sql_statements_on_built_credits(spark):
    rows = credits_df(spark).toPandas()
    con = duckdb.connect()
    con.register("movie_credits", rows)
    for sql, job in ((credits_sql.COSTAR_COMPONENTS, graph.costar_components),
                     (credits_sql.ARTIST_HOPS_FROM_TITLE, graph.artist_hops_from_title)):
        got = compare.rows_of_spark(job(credits_df(spark)))
        want = compare.rows_of_duck(con, sql)
        assert compare.same_rows(got, want), compare.diff(got, want)


def test_links_stay_in_place_when_joined_with_ranks(spark):
    nodes = spark.range(3000).selectExpr("CAST(id AS string) AS node", "id AS number", "IF(id = 0, 2999L, 1L) AS outdeg")
    links = spark.range(1, 3000).selectExpr("'0' AS src", "CAST(id AS string) AS dst").union(
        spark.range(1, 3000).selectExpr("CAST(id AS string)", "'0'"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = graph.links_in_place(links, nodes)
    try:
        assert kept.count() == 3002  # fills the cache, whose partitioning is known from then on
        moved = kept.join(spark.range(3000).withColumnRenamed("id", "number"), "number")
        plan = moved._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in plan and "Exchange" not in plan.split("InMemoryTableScan")[0]
        assert sorted(len(r.targets) for r in moved.where("number = 0").collect()) == [999, 1000, 1000]
    finally:
        kept.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
