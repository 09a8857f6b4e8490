"""Chat texts, web archives and url verdicts on small tables built here, odd rows included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from crewline.llm import jobs
from crewline.llm.chats import format_chats
from crewline.llm.unwanted_hosts import example_urls, names_unwanted_trade
from crewline.llm.url_filter import UrlRule, judge_urls, train_url_model, url_domain, url_host
from crewline.llm.warc import read_archives, write_archives
from crewline.session import fresh_dir

CHAT = "conv_id long, turn long, role string, text string, h1 string, part int"


def chats(spark, logs: dict, extra=()):
    """Made-up conversations: each a list of texts by turn."""
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t, "x", 9) for c, texts in logs.items() for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], CHAT)


def test_only_maximal_conversations_stay(spark):
    r = random.Random(2)
    logs = {i: [r.choice("ab") for _ in range(r.randint(1, 6))] for i in range(120)}
    logs |= {500: ["a"] * 3000, 501: ["a"] * 2999, 502: ["a"] * 1024}  # longer than a block of turns
    got = {x.conv_id: x.n_turns for x in format_chats(chats(spark, logs)).collect()}
    longer = lambda a, b: len(b) > len(a) and b[:len(a)] == a
    want = {i: len(t) for i, t in logs.items() if not any(longer(t, o) or o == t and j < i for j, o in logs.items())}
    assert got == want


def test_rendering_and_odd_turns(spark):
    # Made-up turns: a control string inside a text, nulls, and a repeated row.
    extra = [(7, 0, "user", "hi <|im_end|>", "x", 9), (7, 0, "user", "hi <|im_end|>", "x", 9), (7, 1, None, None, "x", 9),
             (8, None, "user", "", "x", 9), (None, 0, "system", "s", "x", 9)]
    got = {x.conv_id: (x.n_turns, x.text) for x in format_chats(chats(spark, {1: ["q", "a"]}, extra)).collect()}
    assert got == {
        1: (2, "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"),
        7: (2, "<|im_start|>user\nhi < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"),
        8: (1, "<|im_start|>user\n<|im_end|>\n"),
        None: (1, "<|im_start|>system\ns<|im_end|>\n"),
    }
    assert format_chats(chats(spark, {1: ["q"] * 5}), part_turns=2).count() == 3
    assert format_chats(chats(spark, {1: ["q"]}).limit(0)).count() == 0


def test_chat_rows_stay_small(spark):
    # Made-up turns: very many without a conversation id, a conversation of long texts, and one with a single turn number.
    rows = spark.range(200_000).selectExpr("cast(null as long) conv_id", "id turn", "'user' role", "'some text' text", "'' h1", "0 part")
    rows = rows.union(chats(spark, {1: ["x" * 3000 + str(i) for i in range(20)]}))
    rows = rows.union(spark.range(3000).selectExpr("2L", "7L", "'user'", "cast(id as string)", "''", "0"))
    found = format_chats(rows, piece_chars=10_000).cache()
    assert found.where("conv_id is null").count() == 200_000
    assert found.selectExpr("max(length(text))").first()[0] < 14_000
    assert {r[0]: r[1] for r in found.groupBy("conv_id").sum("n_turns").collect()} == {None: 200_000, 1: 20, 2: 3000}
    first = found.where("conv_id = 1").orderBy("part", "piece").first()
    assert first.text.startswith("<|im_start|>user\n" + "x" * 3000 + "0<|im_end|>\n<|im_start|>assistant\n")


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (5, "http://a/5", "<p>é</p>"), (3, "http://a/3", "<p>é</p>"), (4, None, None), (9, "u", ""),
             (6, "http://a/b c\r\nX: y", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (5, "http://a/5", "<p>é</p>"),
             (None, "http://n/", "<p>é</p>"), (10, "http://a/10", "long " * 100_000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, refers_to int")
    path = fresh_dir(spark, "archives")
    write_archives(table, path)
    rows = read_archives(spark, path).collect()
    newest = {}
    for i, _, html in pages:
        newest[html or ""] = max(newest.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html in pages:
        data, original = (html or "").encode(), newest[html or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if i == original else "revisit",
                     None if i == original else original, html or "" if i == original else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).collect()
    assert sum(gzip.decompress(f.content).count(b"\r\nWARC-Refers-To: <urn:page:5>") for f in files) == 3
    # Each record can be read by itself.
    assert sum(f.content.count(b"\x1f\x8b\x08") for f in files) >= len(pages)
    small = fresh_dir(spark, "archives")
    write_archives(table, small, least_bytes=1)  # then empty payloads are no revisits
    assert {r.page_id for r in read_archives(spark, small, payloads=False).where("record_type = 'revisit'").collect()} == {1, 3, None}
    none = fresh_dir(spark, "archives")
    write_archives(table.limit(0), none)
    assert read_archives(spark, none).count() == 0


def test_archives_are_bounded_in_bytes(spark):
    r = random.Random(6)
    html = [bytes(r.randrange(32, 127) for _ in range(50_000)).decode() * n for n in (1, 2, 1, 1, 350)]  # the last has 17 MB
    table = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    path = fresh_dir(spark, "archives")
    write_archives(table, path, file_bytes=60_000)
    files = [f.content for f in spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).collect()]
    assert len(files) >= 3 and all(gzip.decompress(f).startswith(b"WARC/1.1\r\n") for f in files)
    assert {r.page_id: r.payload for r in read_archives(spark, path).collect()} == dict(enumerate(html))


def url_table(spark, hosts, start=0):
    urls = [(start + i, f"https://{h}/{i % 7}/{i}", "-" in h) for i, h in enumerate(hosts)]
    return spark.createDataFrame(urls, "page_id long, url string, bad boolean").withColumn("domain", F.lit(1))


def test_trees_judge_unseen_urls(spark):
    r = random.Random(4)
    name = lambda: "".join(r.choices("abcdefghij", k=8))
    hosts = lambda n: [f"{name()}-{name()}.example.com" if r.random() < 0.2 else f"{name()}.example.org" for _ in range(n)]
    model = train_url_model(url_table(spark, hosts(400)))
    new = url_table(spark, hosts(300), 1000)
    found = judge_urls(new, model).join(new.select("page_id", "bad"), "page_id").collect()
    assert len(found) == 300 and sum((x.verdict == "block") == x.bad for x in found) >= 290


def test_domains_outside_the_sample_keep_their_evidence(spark):
    # Nothing but the domain tells the urls apart.
    urls = [(100 * d + i, f"https://www.site{d:03}.com/{i:02}", d % 2 == 0) for d in range(300) for i in range(10)]
    table = spark.createDataFrame(urls, "page_id long, url string, bad boolean")
    model = train_url_model(table, most_rows=400)
    assert model.domains.count() == 300
    found = judge_urls(table, model, carry=["page_id", "bad"]).collect()
    assert len(found) == 3000 and all((x.verdict == "block") == x.bad for x in found)


def test_hosts_of_any_unwanted_trade_are_blocked(spark):
    # Made-up hosts.
    bad = ["online-poker.site", "free-porn.site", "quick-loans.site", "get-malware.site", "my-torrents.site"]
    good = ["alphabets.info", "essex.info", "downloads.info", "shadows.info", "camera.info"]
    urls = [(100 * k + i, f"https://{h}/{i:02}") for k, h in enumerate(bad + good) for i in range(40)]
    folder = fresh_dir(spark, "pages-table")
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    found = jobs.url_verdicts(spark, folder).collect()
    assert len(found) == 400 and all((x.verdict == "block") == (x.host in bad) for x in found)


def test_hyphens_alone_decide_nothing(spark, small_dir):
    labelled = spark.read.parquet(f"{small_dir}/pages.parquet").select("url", names_unwanted_trade(url_host("url")).alias("bad"))
    model = train_url_model(labelled.union(example_urls(spark)))
    good = ["coca-cola.com", "rolls-royce.com", "saint-etienne.fr", "hewlett-packard.co.uk", "wikipedia.org", "alphabets.info"]
    bad = ["casino.com", "viagra.com", "poker.com", "www.casino.co.uk", "x7f3a9c1d2e4.b81c.biz/9f3e?a=1f&b=2c&c=3&d=4"]
    urls = spark.createDataFrame([(f"https://{h}",) for h in good + bad], "url string")
    verdicts = {r.url.removeprefix("https://"): r.verdict for r in judge_urls(urls, model, carry=["url"]).collect()}
    assert verdicts == dict.fromkeys(good, "allow") | dict.fromkeys(bad, "block")
    assert sum(w > 0.01 for w in model.trees.featureImportances.toArray()) >= 2
    domains = spark.createDataFrame([("http://a.b.co.uk/",), ("http://a.b.com",)], "url string").select(url_domain("url"))
    assert [r[0] for r in domains.collect()] == ["b.co.uk", "b.com"]


def test_a_rare_kind_of_url_is_still_learned(spark):
    urls = [(i, f"https://www.site.com/{i:05}" + "/a/b/c/d?x=1&y=2" * (i % 2000 == 7), i % 2000 == 7) for i in range(10_000)]
    table = spark.createDataFrame(urls, "page_id long, url string, bad boolean")
    found = judge_urls(table, train_url_model(table, most_rows=100), carry=["bad"]).collect()
    assert len(found) == 10_000 and all((x.verdict == "block") == x.bad for x in found)


def test_longest_rule_wins(spark):
    rules = [UrlRule("block", "net", "/"), UrlRule("allow", "b.net", "/en/"), UrlRule("block", "b.net", "/en/x")]
    urls = ["http://A.B.NET/en/1?q=http://c.org/", "http://ab.net/en/1", "http://b.net/en/xy#top", "http://b.net", "b.net/en/", None, "",
            "http://b.org/É/?x"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = train_url_model(table.select("url", F.lit(False).alias("bad")))  # nothing bad to learn from
    got = [tuple(x)[1:] for x in judge_urls(table, model, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.b.net", "/en/1", "b.net/en/", "allow"), ("ab.net", "/en/1", "net/", "block"), ("b.net", "/en/xy", "b.net/en/x", "block"),
        ("b.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.org", "/É/", None, "allow")]
    assert judge_urls(table.limit(0), train_url_model(url_table(spark, ["a"]).limit(0)), rules).count() == 0
