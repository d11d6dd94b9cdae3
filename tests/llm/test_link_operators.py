"""Operators that relate rows to each other, against brute-force versions on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import quotations, sharding, simhash, url_rules, vector_links
from cohortlens.llm.components import connected_components, spanning_links
from cohortlens.session import new_run_dir


def groups(nodes, pairs):
    """Smallest member of each node's group, by repeated relabelling."""
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(300, 340)]
    pairs = chain + star + [(1, 2), (2, 3), (3, 1), (2, 1)]
    random.Random(0).shuffle(pairs)
    links = spark.createDataFrame(pairs + [(7, 7), (None, 8)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == groups({n for pair in pairs for n in pair}, pairs)
    assert connected_components(links.where("false")).count() == 0
    node, root = spanning_links(*map(np.array, zip(*pairs)))
    assert dict(zip(node.tolist(), root.tolist())) == {n: c for n, c in got.items() if n != c}


def test_near_documents_are_found_exactly(spark):
    chosen = random.Random(3)
    texts = [None, "", " \n", "One", "one", "one two", "é é é é"]
    for _ in range(40):
        words = [f"w{chosen.randrange(500)}" for _ in range(150)]
        texts.append(" ".join(words))
        texts += [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (5, 90)]
    rows = [(i, text, "x", -1) for i, text in enumerate(texts)] + [(8, texts[8], "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(docs, 3, 4).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(prints, pairs)
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want) - 10
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == prints[4]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_vectors_link_at_the_threshold(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    rows = [(centres[i % 30] + rng.normal(size=24) * 0.25 * (i % 4)).tolist() for i in range(300)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], [0.0] * 24]
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.0]]
    table = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows + odd)] + [(None, rows[0], "x")],
                                  "vec_id bigint, embedding array<double>, component_id string")
    got = vector_links.near_duplicate_vectors(table, 0.9).collect()
    unit = np.array(rows[:-1])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = groups(range(len(rows) + len(odd)), [*zip(*(side.tolist() for side in np.nonzero(near))),
                                                (len(rows) + 5, len(rows) + 6)])
    assert {r.vec_id: r.component_id for r in got} == want | {None: None}
    links = {r.vec_id: r.n_links for r in got}
    assert [links[i] for i in range(len(rows) - 1)] == near.sum(axis=1).tolist()
    assert all(links[i] == 0 for i in range(len(rows) - 1, len(rows) + 5)) and len(got) == len(want) + 1
    assert vector_links.near_duplicate_vectors(table.where("false")).count() == 0


def test_blocks_give_the_same_links_as_one(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = sorted(vector_links.near_duplicate_vectors(table).collect())
    monkeypatch.setattr(vector_links, "BLOCK_BYTES", 1000)
    assert sorted(vector_links.near_duplicate_vectors(table).collect()) == whole


RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y/", "allow"), ("A.org", "/x/y/z", "block"),
         ("a.org", "/x/y/z", "allow"), ("b.a.org", "/x", "allow"), ("com", "", "block"), (None, "/", "block")]


@pytest.mark.parametrize("rules", [RULES, []])
def test_longest_rule_decides(spark, rules):
    hosts = ["org", "a.org", "b.a.org", "c.b.A.ORG", "ba.org", "com", "x.com", "net", "", "a.org:80", ".org", "a..org"]
    paths = ["", "/", "/x", "/x/", "/x/q", "/x/y/", "/x/y/zz", "/x/y/\U0010ffff", "/xx?q=/x/y/", "/x/z#f"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [None, "", "no scheme", "http://a.org?/x/"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls + urls[:5])],
                                  "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls) + 5
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h.lower() + p, verdict) for h, p, verdict in rules if h and path.startswith(p)
                and (host == h.lower() or host.endswith("." + h.lower()))]
        assert got[i] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), url


def test_a_rule_reaches_all_ranges_of_a_shared_key(spark):
    # The home pages of all hosts under one ending have one key, which fills several ranges.
    rules = spark.createDataFrame([("com", "/", "block"), ("net", "/a", "block")],
                                  "host string, path string, verdict string")
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://h"), "id", F.when(F.col("id") % 4 == 0, ".net/").otherwise(".com/")).alias("url"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = url_rules.judge(pages, rules).groupBy((F.col("page_id") % 4 == 0).alias("net"), "rule", "verdict").count()
        assert {tuple(row) for row in got.collect()} == {
            (True, None, "allow", 1000), (False, "com/", "block", 3000)}
    finally:
        spark.conf.set(coalesce, before)


def test_shards_stay_within_their_size(spark):
    rows = [(i, "x" * (i % 50 * 20), "old") for i in range(600)] + [(1000, "y" * 9000, ""), (1001, None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    read = sharding.write_shards(docs, new_run_dir(spark, "shards-test"), 5000)
    assert sorted(map(tuple, read.select("document.*").collect()), key=lambda r: r[0]) == rows
    sizes = {r.shard: (r.total, r.n) for r in read.groupBy("shard").agg(
        F.sum("n_bytes").alias("total"), F.count("*").alias("n")).collect()}
    assert all(total <= 5000 or n == 1 for total, n in sizes.values())
    names = [name[1:] for name in sizes if name.startswith("b")]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    total = sum(size for size, _ in sizes.values())
    assert len(sizes) < 4 * total / 5000
    for name in names:      # a shard is split off only if its documents did not fit with its neighbour's
        assert not name or sum(size for other, (size, _) in sizes.items() if other.startswith("b" + name[:-1])) > 5000
    assert sharding.assign_shards(docs.where("false"), 5000).count() == 0


def test_rows_without_an_id_and_copies_are_spread(spark):
    rows = [(None, "x" * 100)] * 200 + [(None, f"{i:0100}") for i in range(200)] + [(7, "z" * 6000)] * 3 + [(8, "w" * 4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    read = sharding.write_shards(docs, new_run_dir(spark, "shards-test"), 5000)
    assert sorted(map(tuple, read.select("document.*").collect()), key=str) == sorted(rows, key=str)
    sizes = read.groupBy("shard").agg(F.sum("n_bytes").alias("total"), F.count("*").alias("n")).collect()
    assert all(r.total <= 5000 or r.n == 1 for r in sizes) and len(sizes) < 40


def test_replies_follow_what_they_quote(spark):
    # Messages made up for the test.
    mail = [
        (1, 0, "a", "Shall we meet on Monday?\nI have time in the morning."),
        (1, 1, "b", "> shall we  meet on\n> Monday? I have time in the morning.\nYes, at nine works for me."),
        (1, 2, "c", "> > Shall we meet on Monday?\n> Yes, at nine works for me.\nNine is too early."),
        (1, 3, "d", "An unrelated question about lunch."),
        (1, 4, "e", ">I have time in the morning.\nSo do I."),
        (1, 5, "f", "> never said by anyone here\nWho wrote that?"),
        (2, 0, "a", None), (2, 1, "b", ""), (None, 3, "b", "> x"), (2, None, "c", "lost"),
    ]
    table = spark.createDataFrame([(*row, 9) for row in mail], "conv_id int, turn int, role string, text string, thread int")
    got = {(r.conv_id, r.turn): r for r in quotations.reply_order(table).collect()}
    assert {key: (r.thread, r.reply_to) for key, r in got.items() if key[0] == 1} == {
        (1, 0): (0, None), (1, 1): (0, 0), (1, 2): (0, 1), (1, 3): (3, None), (1, 4): (0, 0), (1, 5): (5, None)}
    assert got[1, 2].text == "Nine is too early." and got[1, 2].n_quotes == 2
    assert len(got) == len(mail) and got[2, 0].text == ""
    assert quotations.reply_order(table.where("false")).count() == 0


def test_replies_to_repeated_messages(spark):
    # Messages made up for the test.
    mail = [
        (1, 1, "Is the hall booked?"), (1, 2, "Yes."), (1, 3, "Is the food ordered?"), (1, 4, "Yes."),
        (1, 5, "Is the band coming?"), (1, 6, "Yes."), (1, 7, "> > Is the band coming?\n> Yes.\nGood."),
        (2, 1, "Is the hall booked?"), (2, 2, "> Is the hall booked?\nYes."), (2, 3, "Is the food ordered?"),
        (2, 4, "> Is the food ordered?\nYes."), (2, 5, "> > Is the hall booked?\n> Yes.\nWhich one?"),
        (2, 6, "> Yes.\nThanks."), (2, 7, "> Yes.\nYes."),
        (3, 1, "We meet at nine.\nBring the old maps."), (3, 2, "Who has a car?\nBring the old maps."),
        (3, 3, "> We meet at nine.\n> Bring the old maps.\nI will."), (3, 4, "> Bring the old maps.\nWhy?"),
    ]
    table = spark.createDataFrame([(c, turn, "a", text) for c, turn, text in mail],
                                  "conv_id int, turn int, role string, text string")
    got = {(r.conv_id, r.turn): r.reply_to for r in quotations.reply_order(table).collect()}
    assert {key: source for key, source in got.items() if source is not None} == {
        (1, 7): 6, (2, 2): 1, (2, 4): 3, (2, 5): 2, (2, 6): 4, (2, 7): 4, (3, 3): 1, (3, 4): 2}


def test_replies_to_some_paragraphs_wrapped_anew(spark):
    # Messages made up for the test.
    mail = [(1, "The hall is free\non Monday night.\n\nThe band wants\nto play late.\n\nWho brings\nthe chairs?"),
            (2, "Another matter altogether."),
            (3, "> The hall is free on\n> Monday night.\n>\n> Who brings the\n> chairs?\nI do.")]
    table = spark.createDataFrame([(1, turn, "a", text) for turn, text in mail],
                                  "conv_id int, turn int, role string, text string")
    got = {r.turn: r.reply_to for r in quotations.reply_order(table).collect()}
    assert got == {1: None, 2: None, 3: 1}
