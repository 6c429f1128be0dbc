"""URL rules and host trust against plain code."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from fundlake.llm.link_trust import Rule, judge_hosts, judge_pages

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/es/"), Rule("block", "bad.org", "/en/1"), Rule("block", "com", "/de/")]
SCHEMA = "page_id long, url string, html string, host string, rule string"


def test_rules_and_urls(spark):
    # Made-up addresses.
    cases = [
        ("http://bad.org/en/1?x=/es/", "bad.org", "/en/1", "bad.org/en/1", "block"), ("http://A.Bad.ORG/en/2", "a.bad.org", "/en/2", "org/", "allow"),
        ("x://notbad.org/es/a#b", "notbad.org", "/es/a", "org/", "allow"), ("https://org/", "org", "/", "org/", "allow"), ("https://a.org", "a.org", "", None, "allow"),
        ("https://a.org?q=/", "a.org", "", None, "allow"), ("https://É.com/de/", "É.com", "/de/", "com/de/", "block"), ("a.org/b", "", "", None, "allow"),
        ("", "", "", None, "allow"), (None, "", "", None, "allow"), ("http:///es/://b.org/", "", "/es/://b.org/", None, "allow"), ("http://u\nv.com/a\nb#c", "u\nv.com", "/a\nb", None, "allow"),
    ]
    rows = [(i, c[0], None, "clash", "clash") for i, c in enumerate(cases)]
    out = judge_pages(spark.createDataFrame(rows + rows[:1], SCHEMA), RULES, steps=2).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in out] == [c[1:] for c in cases[:1] + cases]
    assert judge_pages(spark.createDataFrame([], SCHEMA), RULES, steps=1).count() == 0
    assert judge_pages(spark.createDataFrame(rows, SCHEMA), [], steps=1).where("verdict = 'allow'").count() == len(rows)


def plain_scores(pages, damping, steps):
    weight, links, seeds = defaultdict(int), defaultdict(int), {"allow": defaultdict(int), "block": defaultdict(int)}
    for host, named, verdict in pages:
        weight[host] += 1
        for n in set(named):
            links[host, n] += 1
            weight[n] += 1
        if verdict:
            seeds[verdict][host] += 1
    for host, w in list(weight.items()):
        while host.count(".") > 1:
            above = host.split(".", 1)[1]
            links[host, above] += w
            links[above, host] += w
            host = above
    names = sorted({h for pair in links for h in pair} | {p[0] for p in pages})
    out = {}
    for kind, found in seeds.items():
        m = np.zeros((len(names), len(names)))
        for (a, b), w in links.items():
            if a != b:
                m[(names.index(b), names.index(a)) if kind == "allow" else (names.index(a), names.index(b))] = w
        m = m / np.maximum(m.sum(0), 1)
        start = np.array([found[n] for n in names], float) / max(1, sum(found.values()))
        score = start
        for _ in range(steps):
            score = damping * m @ score + start
        out[kind] = dict(zip(names, score / max(score.sum(), 1e-300)))
    return out


def test_trust_follows_links_and_distrust_goes_back(spark):
    rng = np.random.default_rng(3)
    hosts = [f"{'www.' * (i % 3 == 0)}site{i}.{'com' if i % 2 else 'net'}" for i in range(24)]
    pages = []
    for _ in range(400):
        i = int(rng.integers(24)) if rng.random() < 0.6 else 0  # one host has many pages
        named = [hosts[int(j)] for j in rng.integers(24, size=rng.integers(4)) if (j < 12) == (i < 12) or rng.random() < 0.1]
        pages.append((hosts[i], named, ["allow", None, None][int(rng.integers(3))] if i < 4 else "block" if i in (13, 14) else None))
    html = [" ".join(f'<a href="{["https://", "//"][k % 2]}{n.upper()}/x">' for k, n in enumerate(named)) for _, named, _ in pages]
    df = spark.createDataFrame([(h, t, v) for (h, _, v), t in zip(pages, html)], "host string, html string, verdict string").repartition(5)
    got = {r.host: r for r in judge_hosts(df, 0.85, 12).collect()}
    want = plain_scores(pages, 0.85, 12)
    average = 1 / len(got)
    for host, r in got.items():
        assert abs(r.trust - want["allow"][host]) < 1e-9 and abs(r.distrust - want["block"][host]) < 1e-9
        assert r.blocked == (r.distrust > max(r.trust, average))
    assert {h for h in want["allow"] if want["allow"][h] + want["block"][h] > 0} == {h for h, r in got.items() if r.trust + r.distrust > 0}
    assert any(r.blocked for r in got.values()) and not got[hosts[0]].blocked
