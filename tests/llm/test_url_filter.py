"""Url rules against a plain loop, and trust that moves over links. All pages are made up for the tests."""

from __future__ import annotations

import re

from ledgerwatch.llm import url_filter as U


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def test_rules_on_all_pages(spark, data_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    got = U.page_verdicts(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(urls)
    for r in got:
        host, path = parts(urls[r.page_id])
        fit = [(len(h + p), h + p, v) for h, p, v in U.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fit)[1] if fit else None)
        assert r.verdict == max(fit)[2] if fit else r.verdict in ("allow", "block")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">x</a>' for h in hosts)
    rows = [(1, "https://good.org/fr/1", link("liked.info")), (2, "https://liked.info/1", None), (3, "http://BAD.net/1", None),
            (4, "https://farm.info/1?x", link("bad.net", "bad.net")), (5, "https://alone.info", ""), (6, None, "x"), (7, "no url", link("bad.net")),
            (5, "https://alone.info", ""), (8, "https://farm.info#a://b", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", U.F.lit("clash"))
    got = {r.page_id: r for r in U.judge_pages(df).collect()}
    assert {k: r.verdict for k, r in got.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "block"}
    assert got[2].trust > 0 and got[4].distrust > 0 and got[6].host == got[7].host == ""
    assert U.judge_pages(df).count() == len(rows) and U.judge_pages(df.limit(0)).count() == 0


def test_hosts_of_a_site_share_what_rules_say_of_its_pages(spark):
    rules = (("site.com", "/bad/", "block"), ("fine.org", "/good/", "allow"), ("mixed.info", "/bad/", "block"), ("mixed.info", "/good/", "allow"))
    urls = ["http://a.site.com/bad/1", "http://a.site.com/2", "http://www.b.site.com/3", "http://other.com/4", "http://a.fine.org/good/5", "http://b.fine.org/6",
            "http://mixed.info/bad/7", "http://mixed.info/good/8", "http://mixed.info/good/9", "http://mixed.info/10", "http://10.0.0.1/11", "http://com/12"]
    df = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls, 1)], "page_id long, url string, html string")
    got = {r.page_id: r for r in U.judge_pages(df, rules).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 3, 7}
    assert got[3].distrust > 0 and got[6].trust > 0 and got[4].trust == got[4].distrust == 0
    hosts = spark.createDataFrame([("www.b.site.com",), ("a.site.com",), ("10.0.0.1:80",), ("com",), ("",)], "host string")
    assert {tuple(r) for r in U.parent_edges(hosts).collect()} == {("www.b.site.com", "b.site.com"), ("b.site.com", "site.com"), ("a.site.com", "site.com")}


def test_distrust_fades_along_a_chain_of_links(spark):
    link = lambda h: f'<a href="http://{h}/">x</a>'
    rows = [(0, "http://bad.net/", None)] + [(i, f"http://h{i}.info/", link("bad.net" if i == 1 else f"h{i - 1}.info")) for i in range(1, 40)]
    got = {r.page_id: r.verdict for r in U.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    blocked = sorted(i for i, v in got.items() if v == "block")
    # 0.3 * 0.7 ** i of the seed arrives after i links.
    assert blocked == [i for i in range(40) if 0.3 * 0.7 ** i > U.FAINT]
