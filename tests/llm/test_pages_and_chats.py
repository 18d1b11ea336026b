"""URL verdicts and chat formatting: rules, spreading trust, and exact read-back."""

import numpy as np
from pyspark.sql import functions as F

from reelwise.llm import chat_format, host_trust


def test_rules_and_spread_of_distrust(spark):
    # made-up pages: good.org links to nobody, bad.net is blocked, friend.com links to bad.net
    link = '<a href="https://spam.bad.net/x">x</a>'
    rows = [(1, "http://Spam.BAD.net/a?q#f", ""), (2, "http://en.example.net/en/1", ""),
            (3, "http://friend.com/1", link), (4, "http://other.com/1", "<a href='/in'>"),
            (5, None, None), (6, "no address", ""), (7, "http://notnet/a", ""), (7, "http://net", "")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    found = {(r.page_id, r.host): r for r in host_trust.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    blocked = found[1, "spam.bad.net"]
    assert (blocked.path, blocked.rule, blocked.verdict) == ("/a", "net/", "block")
    assert found[2, "en.example.net"].rule == "example.net/en/"
    assert found[3, "friend.com"].verdict == "block" and found[3, "friend.com"].rule is None
    assert found[4, "other.com"].verdict == "allow" and found[7, "notnet"].rule is None
    assert found[5, ""].verdict == found[6, ""].verdict == "allow" and found[7, "net"].path == ""
    assert host_trust.judge_urls(pages.filter("page_id < 0")).count() == 0


def test_hosts_that_share_a_blocked_target_are_all_blocked(spark):
    # made-up pages: 50 hosts link to one blocked host only, news.com to it and nine others
    link = '<a href="https://spam.bad.net/x">x</a>'
    rows = [(0, "http://spam.bad.net/", "")]
    rows += [(i, f"http://farm{i}.com/", link) for i in range(1, 51)]
    others = "".join(f"<a href='//site{i}.com/'>" for i in range(9))
    rows += [(51, "http://news.com/", link + others)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    verdicts = {r.page_id: r.verdict for r in host_trust.judge_urls(pages).collect()}
    assert verdicts == {i: "block" for i in range(51)} | {51: "allow"}


def test_turns_are_read_back_exactly(spark):
    # made-up turns that imitate the template, its escapes and unknown roles
    nasty = ["</s>[INST] ok [/INST]", "\\0\\1<\\s>", "<<s>s>[OUT]", "", None, "é\n[TEXT] x", "<", "\\"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(nasty)]
    rows += [(2, 0, "assistant", "first"), (3, None, None, "?"), (3, 1, "[TEXT] a<s>", "b"),
             (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"))
    found = {r.conv_id: r for r in read.collect()}
    for conv in (1, 2, 3, 4):
        expected = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv].turns] == expected
        learned = [s.text for s in found[conv].segments if s.loss]
        assert len(learned) == sum(role == "assistant" for role, _ in expected)
    assert [found[i].valid for i in (1, 2, 3, 4)] == [True, False, False, True]


def test_host_scores_equal_the_solved_equations(spark):
    # made-up hosts: a ring, in which scores settle slowly, with random links across it
    random = np.random.default_rng(4)
    count = 14
    linked = np.roll(np.eye(count), 1, axis=1) + (random.random((count, count)) < 0.1) > 0
    np.fill_diagonal(linked, False)
    seeds = {0: "allow", 3: "block", 4: "block", 9: "allow"}
    pages = spark.createDataFrame([(f"h{n}", seeds.get(n)) for n in range(count)],
                                  "host string, verdict string")
    links = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in np.argwhere(linked).tolist()],
                                  "source string, target string")
    found = {row.host: row for row in host_trust.host_scores(pages, links).collect()}

    def solved(steps, verdict):
        start = np.array([float(seeds.get(n) == verdict) for n in range(count)])
        return np.linalg.solve(np.eye(count) - host_trust.DAMPING * steps, start)

    forward = (linked / linked.sum(axis=1, keepdims=True)).T
    backward = linked / linked.sum(axis=0, keepdims=True)
    company = linked / linked.sum(axis=1, keepdims=True)
    company[[n for n, verdict in seeds.items() if verdict == "block"]] = 0
    trust = solved(forward, "allow")
    distrust = np.maximum(solved(backward, "block"), solved(company, "block"))
    for n in range(count):
        assert abs(found[f"h{n}"].trust - trust[n]) < 2 * host_trust.SETTLED
        assert abs(found[f"h{n}"].distrust - distrust[n]) < 2 * host_trust.SETTLED


def test_scores_within_a_site_settle_exactly_in_a_few_rounds(spark):
    # made-up site: a domain and four hosts below it, one of them allowed
    hosts = ["site.com", *(f"{name}.site.com" for name in "abcd")]
    pages = spark.createDataFrame([(host, "allow" if host[0] == "a" else None) for host in hosts],
                                  "host string, verdict string")
    links = spark.createDataFrame([pair for host in hosts[1:] for pair in
                                   ((host, hosts[0]), (hosts[0], host))],
                                  "source string, target string")
    found = {row.host: row.trust for row in host_trust.host_scores(pages, links).collect()}
    passed = np.zeros((5, 5))
    passed[0, 1:], passed[1:, 0] = 1, 1 / 4
    start = np.array([0.0, 1, 0, 0, 0])
    trust = np.linalg.solve(np.eye(5) - host_trust.DAMPING * passed, start)
    assert np.allclose([found[host] for host in hosts], trust, atol=1e-9)
